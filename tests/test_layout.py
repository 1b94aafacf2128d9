"""The package imports cleanly and stands on its own."""

from __future__ import annotations

import ast
import importlib
import pathlib
import pkgutil

import ledgerlint

ROOT = pathlib.Path(ledgerlint.__file__).resolve().parent.parent


def test_every_module_imports():
    for info in pkgutil.walk_packages(ledgerlint.__path__, "ledgerlint."):
        importlib.import_module(info.name)
