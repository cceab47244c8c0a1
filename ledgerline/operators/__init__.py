"""DataFrame -> DataFrame steps: load checks, numbering, order lines, marts and audits."""
