"""Tests for waiting on a subprocess that has closed stdout but not yet exited."""

import os
import time

import pytest

from foldgrade.operators.extractor import _run


def supports_pidfd():
    try:
        os.close(os.pidfd_open(os.getpid()))
    except (AttributeError, OSError):
        return False
    return True


def make_slow_exit_command(seconds, exit_command="exit 3"):
    return ["sh", "-c", f"cat; exec >&-; sleep {seconds}; {exit_command}"]


def test_exit_is_detected_without_polling_when_pidfd_is_supported(monkeypatch):
    sleep_calls, original_sleep = [], time.sleep
    monkeypatch.setattr(
        time,
        "sleep",
        lambda seconds: sleep_calls.append(seconds) or original_sleep(seconds),
    )
    assert _run(make_slow_exit_command(0.1), b"0 1", 60) == (3, "0 1")
    assert (not sleep_calls) == supports_pidfd()


@pytest.mark.parametrize("refused", [False, True])
def test_handles_exit_crash_and_timeout_with_and_without_pidfd(monkeypatch, refused):
    def raise_permission_error(_):
        raise PermissionError

    if refused:
        monkeypatch.setattr(os, "pidfd_open", raise_permission_error, raising=False)
    assert _run(make_slow_exit_command(0.05), b"0", 60) == (3, "0")
    assert _run(make_slow_exit_command(0.05, "kill -9 $$"), b"0", 60) == (-9, "0")
    start = time.monotonic()
    assert _run(make_slow_exit_command(60), b"", 0.3) == (None, "")
    assert 0.3 <= time.monotonic() - start < 30
