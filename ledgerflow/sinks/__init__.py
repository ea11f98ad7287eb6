"""Table writers: batch-partitioned appends, dead letters and partition replacement."""
