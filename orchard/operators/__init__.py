"""DataFrame -> DataFrame analyses, one module per domain."""
