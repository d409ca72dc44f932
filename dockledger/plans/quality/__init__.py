"""Jobs that detect data quality issues in the manifests or introduced by cleaning them."""
