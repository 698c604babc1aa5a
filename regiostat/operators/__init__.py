"""DataFrame -> DataFrame operators: cleaning, facts, ranking, clustering, reports, warehouse."""
