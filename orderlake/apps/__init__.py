"""Applications for ``spark-submit``; they share nothing but stored folders."""
