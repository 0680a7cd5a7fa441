"""Reading the source feeds and writing analytics tables."""

from carepath.sources.tables import read_source, read_sources
from carepath.sources.workspace import materialize, run_dir, scratch_root

__all__ = ["materialize", "read_source", "read_sources", "run_dir", "scratch_root"]
