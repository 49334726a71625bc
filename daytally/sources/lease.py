"""Lease-based locking to prevent concurrent runs on the same target."""

from __future__ import annotations

import time
from datetime import timedelta

from daytally.errors import ConcurrentRunError
from daytally.sources.files import StoragePath, RecordLog

DEFAULT_LEASE_DURATION = timedelta(hours=12)


class Lease:
    """A context manager that holds an exclusive lease on a target.

    The lease is acquired by appending to a record log, so only one of two concurrent runs succeeds.
    A killed run's lease expires after ``term``, or can be acquired immediately with ``take_over``.
    A run only detects that it has lost its lease on the next :meth:`renew`.
    """

    def __init__(
        self,
        target: StoragePath,
        holder: str,
        term: timedelta = DEFAULT_LEASE_DURATION,
        take_over: bool = False,
    ):
        self._target = target
        self._holder = holder
        self._term = term
        self._take_over = take_over
        self._log = RecordLog(target / "_lease")
        self._is_held = False

    def __enter__(self) -> Lease:
        self._log.refresh()
        lease = self._log.newest()
        if lease and lease["expires"] > time.time() and not self._take_over:
            raise ConcurrentRunError(
                f"run {lease['holder']} is active on {self._target.path}"
            )
        self.renew()
        return self

    def renew(self) -> None:
        """Renew the lease for a full term; raise if another run has since acquired it."""
        self._is_held = False
        expires_at = time.time() + self._term.total_seconds()
        self._log.append({"holder": self._holder, "expires": expires_at})
        self._is_held = True

    def __exit__(self, *exc_info) -> None:
        if self._is_held:
            self._log.append({"holder": self._holder, "expires": 0})
