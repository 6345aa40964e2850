"""DataFrame -> DataFrame building blocks for reports, statistics, topics and outboxes."""
