"""Plans that compose the operators: the warehouse build, incremental loads, and
the named jobs users run."""
