"""Plan-level building blocks: distributed global ordering, exports and layouts."""
