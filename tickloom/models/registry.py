"""Persist fitted models. Each fit is saved to its own directory, so earlier versions remain usable."""

import uuid
from datetime import datetime, timezone
from typing import TypeVar

from pyspark.ml import Model

from tickloom.sources.store import Store

M = TypeVar("M", bound=Model)


def save_and_reload(model: M, store: Store, name: str) -> M:
    """Save the model under ``models/<name>/<timestamp>-<id>`` and return the reloaded copy to use for scoring."""
    path = store.path(
        f"models/{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    model.save(path)
    return type(model).load(path)
