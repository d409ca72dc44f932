"""Jobs that compute and publish the waste dashboard's data."""
