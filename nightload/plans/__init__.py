"""Jobs that combine operators with writes: extract, load, sync and set up."""
