"""Named queries over a table folder, and the DuckDB SQL that states their results."""
