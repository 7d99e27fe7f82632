"""The ready-made queries and streaming jobs by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetsnap.sources.tables import Tables
from fleetsnap.streaming import fleet, installs, logs
from fleetsnap.streaming.jobs import StreamJob

PACKAGES = (
    "backup",
    "restore",
    "plans",
    "audit",
    "sources",
    "inventory",
    "installs",
    "streaming",
    "models",
)

STREAMS: dict[str, Callable[[Tables, str], StreamJob]] = {
    "progress": lambda tables, state: installs.InstallMonitor(
        tables.stream("install_polls"), state
    ),
    "recent-progress": lambda tables, state: installs.RecentInstallMonitor(
        tables.stream("install_polls"), state
    ),
    "completion": lambda tables, state: installs.InstallStates(
        tables.stream("install_polls"), state
    ),
    "alerts": lambda tables, state: installs.FailureAlerts(
        tables.stream("install_polls"), state
    ),
    "pickups": lambda tables, state: installs.RequestPickupMonitor(
        tables.stream("restore_requests"), tables.stream("install_polls"), state
    ),
    "inventory": lambda tables, state: fleet.CurrentInventory(
        tables.stream("status_docs"), state
    ),
    "dispatch": lambda tables, state: fleet.RestoreDispatcher(
        tables.stream("restore_requests"),
        tables.read("clusters"),
        tables.backup_files(),
        state,
    ),
    "audit": lambda tables, state: logs.AuditIngest(tables.stream("log_lines"), state),
    "copy-failures": lambda tables, state: logs.CopyFailureRates(
        tables.stream("log_lines"), state
    ),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of each package's ``queries`` module. Each takes a session and a folder of tables."""
    modules = [
        importlib.import_module(f"fleetsnap.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
