"""DataFrame transformations used to compose the jobs in ``plans``."""
