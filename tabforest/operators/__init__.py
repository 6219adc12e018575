"""DataFrame operators: typing, assembly, sampling, profiles, metrics and forests."""
