"""Answers kept across stopped jobs, and template sets too large for a query plan."""

import pytest
from shopgrain.operators import inference


def asking(log):
    """A made-up model that notes every prompt it gets; one prompt fails as long as no file says otherwise."""
    def build():
        import os

        def answer(prompt, **settings):
            with open(os.path.join(log, "asked"), "a") as out:
                out.write(f"{prompt}\n")
            if prompt == "late" and not os.path.exists(os.path.join(log, "ready")):
                raise RuntimeError("not yet")
            return f"{prompt} {settings.get('top_p')}"
        return answer
    return build


def test_stopped_job_asks_only_open_prompts(spark, tmp_path, monkeypatch):
    log, store = tmp_path / "log", str(tmp_path / "answers")
    log.mkdir()
    rows = [(i, f"question {i % 40}") for i in range(60)] + [(60, "late"), (61, None)]
    asked = spark.createDataFrame(rows, "query_id long, prompt string")

    def prompts():
        return (log / "asked").read_text().splitlines() if (log / "asked").exists() else []
    real, calls = inference.batch_generate, []

    def stopping(*args, **kwargs):
        calls.append(1)
        if len(calls) == 3:
            raise KeyboardInterrupt
        return real(*args, **kwargs)
    with monkeypatch.context() as m:
        m.setattr(inference, "batch_generate", stopping)
        with pytest.raises(KeyboardInterrupt):
            inference.generate_stored(asked, "prompt", asking(str(log)), store, round_prompts=10, top_p=1)
    before = prompts()
    assert 0 < len(before) < 42
    got = {r.query_id: r for r in inference.generate_stored(asked, "prompt", asking(str(log)), store, round_prompts=10, top_p=1).collect()}
    done = [p for p in prompts() if p != "late"]
    assert len(done) == len(set(done)) == 41 and len(got) == 62  # every prompt was asked once
    assert all(got[i].response == f"{p or ''} 1".strip() for i, p in rows if p != "late")
    assert got[60].response is None and got[60].error == "ERROR: not yet"
    (log / "ready").touch()
    n = len(prompts())
    again = {r.query_id: r for r in inference.generate_stored(asked, "prompt", asking(str(log)), store, top_p=1).collect()}
    assert again[60].response == "late 1" and again[60].error is None and prompts()[n:] == ["late"]
