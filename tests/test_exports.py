import json
from tidepool.sinks.search import bulk_body


def test_bulk_body_indexes_under_ids():
    body = bulk_body([("7", '{"wl-1":2.5}'), ("8", '{"wl-2":null}')], "readings")
    lines = body.strip().split("\n")
    assert json.loads(lines[0]) == {"index": {"_index": "readings", "_id": "7"}}
    assert json.loads(lines[3]) == {"wl-2": None}


class _FileBackedHash:
    """A made-up stand-in for a hash server: appends writes to a local file for the test."""

    def __init__(self, path):
        self.path = path

    def hset_many(self, name, mapping):
        with open(self.path, "a") as f:
            f.write(json.dumps([name, mapping]) + "\n")

    def close(self):
        pass


class _FileBackedBulk:
    """A made-up stand-in for a search server: appends bulk bodies to a local file."""

    def __init__(self, path):
        self.path = path

    def bulk(self, body):
        with open(self.path, "a") as f:
            f.write(body)

    def close(self):
        pass
