"""DataFrame operators of the pipeline: typing, validation, star schema, KPIs and reports."""
