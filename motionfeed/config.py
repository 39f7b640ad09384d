"""The settings of a deployment, read from a TOML file such as ``motionfeed.example.toml``."""

import os
import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from motionfeed.sources.positions import EARLIEST, StartPosition, start_position
from motionfeed.sources.topics import DEFAULT_MAX_EVENTS
from motionfeed.streaming.control import AVAILABLE_NOW, StreamSettings

# Live previews supported by each source type.
PREVIEWS = {"files": ("rows",), "topic": ("bodies", "rows")}


@dataclass(frozen=True)
class Connection:
    """A connector's format and options. Options may contain credentials, so they are excluded from ``repr``."""

    format: str
    options: Mapping[str, str] = field(repr=False)


@dataclass(frozen=True)
class StreamPlan:
    """A ``[streams.NAME]`` section, defining a stream from the sensor ``files`` or the ``topic`` to its own table.

    A section without a source only overrides settings for the stage with the same name. The trigger and
    rate limits default to the deployment's values.
    """

    trigger: str
    max_files: int
    max_events: int
    source: str | None = None
    table: str | None = None
    start: StartPosition = EARLIEST
    previews: Sequence[str] = ()

    def __post_init__(self):
        if self.source is not None and (self.source not in PREVIEWS or not self.table):
            raise ValueError(
                f"a stream needs a table, and one of the sources {list(PREVIEWS)}"
            )
        if not set(self.previews) <= set(PREVIEWS.get(self.source, ())):
            raise ValueError(f"each source has its own previews: {PREVIEWS}")


@dataclass(frozen=True)
class Deployment:
    """Sources, sinks and batch size limits for each stage. Settings for unused stages can be omitted."""

    checkpoints: str
    sensor_files: str | None = None
    sensor_table: str | None = None
    located_files: str | None = None
    staging_table: str | None = None
    readings_table: str | None = None
    unmatched_table: str | None = None
    warehouse_table: str | None = None
    topic: Connection | None = None
    warehouse: Connection | None = None
    warehouse_columns: Mapping[str, str] = field(default_factory=dict)
    table_format: str = "parquet"
    trigger: str = AVAILABLE_NOW
    max_files: int = 1
    max_events: int = DEFAULT_MAX_EVENTS
    streams: Mapping[str, Mapping] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> "Deployment":
        return cls.parse(Path(path).read_text(encoding="utf-8"))

    @classmethod
    def parse(cls, text: str) -> "Deployment":
        """Parse TOML, expanding ``${NAME}`` environment variables in connector options."""
        settings = tomllib.loads(text)
        for name in settings.keys() & {"topic", "warehouse"}:
            options = {
                key: _expand_env_vars(str(value))
                for key, value in settings[name]["options"].items()
            }
            settings[name] = Connection(settings[name]["format"], options)
        return cls(**settings)

    def plan(self, name: str) -> StreamPlan:
        overrides = self.streams.get(name, {})
        defaults = {
            "trigger": self.trigger,
            "max_files": self.max_files,
            "max_events": self.max_events,
        }
        return StreamPlan(
            **{
                **defaults,
                **overrides,
                "start": start_position(**overrides.get("start", {})),
            }
        )

    def stream(self, name: str) -> StreamSettings:
        return StreamSettings(
            f"{self.checkpoints}/{name}", name, self.plan(name).trigger
        )


def _expand_env_vars(value: str) -> str:
    return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], value)
