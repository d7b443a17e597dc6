"""Jobs: end-to-end runs over a folder of deliveries, builds, loads and exports."""
