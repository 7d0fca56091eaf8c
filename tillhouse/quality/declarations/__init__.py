"""Built-in validation suites and data contracts, declared in TOML."""

import tomllib
from importlib import resources
from pathlib import Path


def load_config(default_resource: str, path: str | None = None) -> dict:
    """Load the TOML file at ``path``, or this package's ``default_resource`` if no path is given."""
    source = Path(path) if path else resources.files(__name__) / default_resource
    return tomllib.loads(source.read_text(encoding="utf-8"))
