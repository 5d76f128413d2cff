"""Film theme analysis: term statistics, summaries and models built from film overviews."""
