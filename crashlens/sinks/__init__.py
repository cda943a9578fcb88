"""Writing results: a folder replaced on every write, or a table replaced partition by partition."""

from crashlens.sinks.partitions import read_if_present, replace_partitions

__all__ = [ "read_if_present", "replace_partitions"]
