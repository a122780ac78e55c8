"""In-process stand-ins used by the tests: a lookup transport and small files."""

from __future__ import annotations

import json
import os
import socket
import uuid


class RecordingService:
    """Answers lookups from a fixed record list and logs every call to a folder.

    ``script`` maps a request body to a list of (status, text) answers given in
    turn before the normal answer; an answer of ``None`` raises a timeout.
    """

    def __init__(self, records, log_dir, envelope=False, script=None):
        self.records = records
        self.log_dir = log_dir
        self.envelope = envelope
        self.script = script or {}

    def _attempt(self, body):
        marker = os.path.join(self.log_dir, "{}.call".format(uuid.uuid4().hex))
        with open(marker, "w", encoding="utf-8") as fh:
            fh.write(body)
        return sum(1 for f in os.listdir(self.log_dir) if open(os.path.join(self.log_dir, f), encoding="utf-8").read() == body)

    def __call__(self, url, body, headers, timeout):
        n = self._attempt(body)
        scripted = self.script.get(body, [])
        if n <= len(scripted):
            answer = scripted[n - 1]
            if answer is None:
                raise socket.timeout("timed out")
            return answer
        names = set(json.loads(body)["request"])
        found = [r for r in self.records if r.get("station") in names]
        if self.envelope:
            return 200, json.dumps({"trafficsStationBean": sorted(found, key=lambda r: r["id"])})
        return 200, json.dumps(found)


def calls(log_dir):
    return [open(os.path.join(log_dir, f), encoding="utf-8").read() for f in os.listdir(log_dir)]


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
