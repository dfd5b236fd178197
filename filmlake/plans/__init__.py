"""The catalogue itself: stored tables, the refresh pipeline, landing of feed lines,
the rating-change feed and learned models."""
