"""Fault injection helpers that simulate a process being killed at a chosen step of a job."""

from __future__ import annotations


class SimulatedCrash(BaseException):
    """An injected crash that extends ``BaseException`` to bypass the job's error handling."""


def stop(*_arguments: object, **_options: object) -> None:
    """Raise :class:`SimulatedCrash`. Use this in place of the step at which the job should crash."""
    raise SimulatedCrash
