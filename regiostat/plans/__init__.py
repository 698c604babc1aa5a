"""Plans: the shared intermediate tables of a data folder and the jobs built on them."""
