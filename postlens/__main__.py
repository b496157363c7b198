"""Run a ready-made job from the command line.

    python -m postlens list
    python -m postlens word_counts /data/feed --show 20
    python -m postlens enrich_backfill /data/feed --out /data/out/enriched --master yarn

A job reads the folder of tables given as ``root``; its result is shown, or
written as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from postlens.plans import documents, enrichment, feed, intents, posts, profiles, scorer, words

MODULES = (posts, enrichment, words, profiles, feed, intents, scorer, documents)


def jobs() -> dict:
    """Every ``job(spark, root)`` of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            returns_frame = fn.__annotations__.get("return") in ("DataFrame", "'DataFrame'")
            if [p.name for p in params[:2]] == ["spark", "root"] and len(required) == 2 and returns_frame:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="postlens", description="Run a postlens job over a folder of tables.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder of Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", help="shared folder for written outputs and checkpoints")
    args = parser.parse_args(argv)

    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; try 'list'")

    from postlens.session import build_session

    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    result = available[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
