"""DataFrame-to-DataFrame operators: joins and nesting, aggregates, ordering, routing and audits."""
