"""Helpers for configuring streaming tests and simulating crashes."""

from __future__ import annotations

from pathlib import Path

from isotherm.streaming.runtime import StreamSettings


def make_drain_settings(base_dir: Path, **kwargs) -> StreamSettings:
    return StreamSettings(
        str(base_dir / "output"), str(base_dir / "checkpoints"), drain=True, **kwargs
    )


def delete_last_commit(settings: StreamSettings) -> None:
    """Delete each job's latest commit to simulate a crash between writing and committing a batch."""
    for commits_dir in Path(settings.checkpoint_dir).glob("*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
