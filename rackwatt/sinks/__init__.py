"""Output sinks: restartable tables, line-protocol files, per-facility buckets and user-supplied senders."""
