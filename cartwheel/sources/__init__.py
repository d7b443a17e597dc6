"""Sources and sinks: raw event deliveries in, modelled tables out."""
