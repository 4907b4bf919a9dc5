"""DataFrame -> DataFrame building blocks. Each operator is lazy: it only adds to the
logical plan, so Catalyst can prune columns, push filters and plan exchanges."""
