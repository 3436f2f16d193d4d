"""Load job settings from a TOML file, expanding ``${NAME}`` environment variables in string values.

A missing, unknown or invalid setting raises ``ConfigError`` before any data is read.
"""

import os
import tomllib
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from string import Template

from pyspark.sql import SparkSession

from odograph.jobs.archive import ArchiveSettings
from odograph.jobs.device_client import ClientSettings
from odograph.retries import RetryPolicy
from odograph.sources.brokers import Broker, FolderBroker, KafkaBroker
from odograph.sources.database import DatabaseSettings
from odograph.streaming.ingest import IngestSettings


class ConfigError(ValueError):
    pass


@dataclass(frozen=True)
class Config:
    sections: dict

    @classmethod
    def load(cls, path: str) -> "Config":
        try:
            return cls(
                _expand_env_vars(tomllib.loads(Path(path).read_text(encoding="utf-8")))
            )
        except KeyError as error:
            raise ConfigError(
                f"{path} needs the environment variable {error}"
            ) from error
        except (OSError, ValueError) as error:
            raise ConfigError(f"{path}: {error}") from error

    def broker(self, spark: SparkSession) -> Broker:
        """Return a ``KafkaBroker`` if ``[broker]`` sets ``servers``, otherwise a ``FolderBroker`` at its ``path``."""
        values = self.sections.get("broker", {})
        return _build_section(
            "broker",
            KafkaBroker if "servers" in values else FolderBroker,
            values | {"spark": spark},
        )

    def client(self) -> ClientSettings | None:
        """Return the fleet-wide settings, or None if ``[client]`` is absent and per-device settings apply."""
        return (
            _build_section("client", ClientSettings, self.sections["client"])
            if "client" in self.sections
            else None
        )

    def archive(self) -> ArchiveSettings:
        return _build_section(
            "archive", ArchiveSettings, self.sections.get("archive", {})
        )

    def ingest(self, spark: SparkSession) -> IngestSettings:
        return _build_section(
            "ingest",
            IngestSettings,
            self.sections.get("ingest", {}) | {"source": self.broker(spark)},
        )


_SUBSECTIONS = {
    "database": DatabaseSettings,
    "restarts": RetryPolicy,
    "retries": RetryPolicy,
}


def _build_section[T](section: str, factory: Callable[..., T], values: dict) -> T:
    subsections = values.keys() & _SUBSECTIONS
    nested = {
        name: _build_section(f"{section}.{name}", _SUBSECTIONS[name], values[name])
        for name in subsections
    }
    try:
        return factory(**values | nested)
    except (TypeError, ValueError) as error:
        raise ConfigError(f"[{section}]: {error}") from error


def _expand_env_vars(value: object) -> object:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return Template(value).substitute(os.environ) if isinstance(value, str) else value
