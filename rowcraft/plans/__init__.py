"""Named jobs over the project's tables, each beside the SQL that states its result."""
