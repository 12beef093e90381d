"""DataFrame transformations shared by the batch jobs, streams, reports and models."""
