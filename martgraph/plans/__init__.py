"""Plans: the library's jobs, each a DataFrame plan over the feeds, plus jobs over a folder."""
