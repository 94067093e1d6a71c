"""Writers for the stored tables: appends published all-or-nothing."""
