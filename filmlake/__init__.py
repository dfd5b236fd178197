"""filmlake: a PySpark library that turns landed film-catalogue feeds into checked,
versioned tables and the reports built on them."""

__version__ = "0.1.0"
