"""DataFrame operators: the modelled tables, rollups and reports."""
