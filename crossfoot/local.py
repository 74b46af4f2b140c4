"""Set-up that only a session on a single machine gets."""

from __future__ import annotations

import tempfile

from pyspark import SparkContext


def is_local(context: SparkContext) -> bool:
    """Whether all of a session's tasks run on this machine."""
    return context.master.startswith("local")


def ensure_local_checkpoint_dir(context: SparkContext) -> None:
    """Give a local session that names no checkpoint folder a temporary one. A cluster gets none."""
    if is_local(context) and not context.getCheckpointDir():
        context.setCheckpointDir(tempfile.mkdtemp(prefix="crossfoot-"))
