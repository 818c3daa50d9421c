"""Helpers for simulating failures."""

from pathlib import Path


def delete_last_commit(checkpoint_dir):
    """Delete the latest commit file to simulate a crash between writing and committing a batch."""
    commits_dir = Path(str(checkpoint_dir).removeprefix("file:"), "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
