"""DataFrame -> DataFrame transforms: cleaning, features, clustering and scoring."""
