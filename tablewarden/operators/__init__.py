"""Generic operators with no governance logic: joins, row mutations, timelines, sets and graphs."""
