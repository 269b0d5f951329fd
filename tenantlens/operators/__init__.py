"""DataFrame-to-DataFrame operators: inventory, principals, report, audits, validation,
deployments and change tables."""
