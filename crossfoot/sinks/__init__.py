"""Output sinks: ranked reports, result bundles and incrementally updated tables."""
