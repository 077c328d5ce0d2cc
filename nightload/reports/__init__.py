"""Reports, monitors and models computed from the warehouse."""
