"""DataFrame -> DataFrame jobs, grouped by the table family they work on."""
