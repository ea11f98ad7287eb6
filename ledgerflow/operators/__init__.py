"""DataFrame transformations shared by batch jobs and streams."""
