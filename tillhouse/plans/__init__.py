"""The shop's batch jobs, each a set of DataFrame transformations with I/O kept at the job boundaries."""
