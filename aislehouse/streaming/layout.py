"""Where each layer table of one lakehouse lives, under a shared root folder."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """Paths of the layer tables and checkpoints under ``root``.

    Bronze tables, unreadable files, file logs and commit records are
    partitioned by ``load`` (one folder per load or stream batch); silver sales
    and sensor tables, the keys whose older rows they replace, and live
    aggregates by ``batch`` (one folder per merge batch); the silver order table
    by hash buckets of the order id.  ``order_buckets`` holds for the life of that
    table: choose it so that a bucket stays under about 256 MB.
    """

    root: str
    order_buckets: int = 64

    def bronze(self, feed: str) -> str:
        return f"{self.root}/bronze/{feed}"

    def quarantine(self, feed: str) -> str:
        return f"{self.root}/quarantine/{feed}"

    def file_log(self, feed: str) -> str:
        return f"{self.root}/loads/{feed}/files"

    def commits(self, feed: str) -> str:
        return f"{self.root}/loads/{feed}/commits"

    def silver(self, feed: str) -> str:
        return f"{self.root}/silver/{feed}"

    def replaced(self, feed: str) -> str:
        return f"{self.root}/silver_replaced/{feed}"

    def gold(self, mart: str) -> str:
        return f"{self.root}/gold/{mart}"

    def state(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    def checkpoint(self, job: str) -> str:
        return f"{self.root}/checkpoints/{job}"
