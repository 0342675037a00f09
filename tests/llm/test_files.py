import pytest

from ratewright.llm import files
from tests.support import Stop


def test_failed_write_leaves_no_file_and_retries_are_idempotent(tmp_path):
    output_dir = f"file:{tmp_path}"
    with pytest.raises(Stop), files.creating(output_dir, "part") as stream:
        stream.write(b"half")
        raise Stop
    assert list(tmp_path.glob("[!.]*")) == []

    for _ in range(2):
        with files.creating(output_dir, "part") as stream:
            stream.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"whole"]
