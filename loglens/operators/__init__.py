"""DataFrame-to-DataFrame building blocks that the jobs in ``loglens.plans`` compose."""
