"""Command-line launcher: run a stream job or a batch query as an application.

    python -m tagjoy.cli hourly-stream --landing L --out O --checkpoint C [--trigger-seconds 3600]
    python -m tagjoy.cli sliding-stream --landing L --out O --checkpoint C [--window-seconds 3600 --slide-seconds 600]
    python -m tagjoy.cli closed-hours-stream --landing L --out O --checkpoint C [--watermark-seconds 3600]
    python -m tagjoy.cli ingest-stream --landing L --out O --checkpoint C
    python -m tagjoy.cli batch QUERY --tables T --out O

Stream jobs read landed status files (Parquet or JSON lines) and run until
stopped, or until the files landed so far are consumed with ``--available-now``.
"""

from __future__ import annotations

import argparse
from contextlib import nullcontext

from tagjoy.plans import approx, audience, hourly, influence, posts, reach, sliding, trends, watermark

BATCH_QUERIES = {
    "hourly_smile_ranking": hourly.hourly_smile_ranking,
    "hourly_smile_replay": hourly.hourly_smile_replay,
    "deduped_hourly_smile_replay": hourly.deduped_hourly_smile_replay,
    "hourly_smile_by_lang": hourly.hourly_smile_by_lang,
    "daily_smile_ranking": hourly.daily_smile_ranking,
    "sliding_emoji_ranking": sliding.sliding_emoji_ranking,
    "sliding_emoji_by_lang": sliding.sliding_emoji_by_lang,
    "report_sink": sliding.report_sink,
    "sliding_window": sliding.sliding_window,
    "first_score_per_key": sliding.first_score_per_key,
    "sort_by_score": sliding.sort_by_score,
    "window_leader_changes": sliding.window_leader_changes,
    "first_score_changes": sliding.first_score_changes,
    "event_time_watermark": watermark.event_time_watermark,
    "watermarked_hourly_top": watermark.watermarked_hourly_top,
    "keyword_filter": posts.keyword_filter,
    "rising_hashtags": trends.rising_hashtags,
    "track_term_reach": reach.track_term_reach,
    "tag_audience_by_range": audience.tag_audience_by_range,
    "author_influence": influence.author_influence,
    "approx_distinct_tags_per_hour": approx.approx_distinct_tags_per_hour,
    "approx_heavy_tags_per_window": approx.approx_heavy_tags_per_window,
    "approx_lag_quantiles": approx.approx_lag_quantiles,
}


def parser() -> argparse.ArgumentParser:
    """Options of each command, with the jobs' defaults (top 10, 3600 s batches, 600 s windows)."""
    p = argparse.ArgumentParser(prog="tagjoy", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("hourly-stream", "sliding-stream", "closed-hours-stream"):
        s = sub.add_parser(name)
        s.add_argument("--landing", required=True, help="folder of landed status files")
        s.add_argument("--format", default="parquet", choices=["parquet", "json", "lines"],
                       help="landed statuses as Parquet or JSON, or raw stream messages as JSON-lines files")
        s.add_argument("--out", required=True)
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--top-n", type=int, default=10)
        s.add_argument("--trigger-seconds", type=int, default=10)
        s.add_argument("--files-per-trigger", type=int, default=64)
        s.add_argument("--watermark-seconds", type=int, default=600)
        s.add_argument("--available-now", action="store_true")
        s.add_argument("--master", default=None)
    sub.choices["hourly-stream"].add_argument("--batch-seconds", type=int, default=3600,
                                              help="arrival batch each ranking covers")
    # This job's watermark follows creation times, which lag further behind than arrivals.
    sub.choices["closed-hours-stream"].set_defaults(watermark_seconds=watermark.DELAY_SECONDS)
    sub.choices["sliding-stream"].add_argument("--window-seconds", type=int, default=600)
    sub.choices["sliding-stream"].add_argument("--slide-seconds", type=int, default=None,
                                               help="defaults to the trigger interval")
    sub.choices["sliding-stream"].add_argument("--close-when-idle", action="store_true",
                                               help="report the last windows when no more posts come")
    i = sub.add_parser("ingest-stream", help="land raw JSON-lines files as typed posts and a quarantine")
    i.add_argument("--landing", required=True)
    i.add_argument("--out", required=True)
    i.add_argument("--checkpoint", required=True)
    i.add_argument("--trigger-seconds", type=int, default=60)
    i.add_argument("--files-per-trigger", type=int, default=64)
    i.add_argument("--available-now", action="store_true")
    i.add_argument("--master", default=None)
    b = sub.add_parser("batch")
    b.add_argument("query", choices=sorted(BATCH_QUERIES))
    b.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    b.add_argument("--out", required=True)
    b.add_argument("--master", default=None)
    return p


def _ranking_writers(spark, args) -> list:
    """Writers of a ranking job (and the quarantine, for raw lines)."""
    from tagjoy.streaming import hourly, sliding, sources
    from tagjoy.streaming.idle import idle_sliding_stream
    from tagjoy.streaming.watermark import closed_hour_top_stream
    writers = []
    if args.format == "lines":
        lines = sources.read_raw_line_stream(spark, args.landing, args.files_per_trigger)
        posts_stream = sources.line_posts(lines)
        writers.append(sources.quarantine_stream(lines, f"{args.out}/quarantine", f"{args.checkpoint}/quarantine"))
    else:
        posts_stream = sources.status_posts(
            sources.read_status_stream(spark, args.landing, args.files_per_trigger, args.format))
    ranking_ckpt = f"{args.checkpoint}/ranking"
    if args.command == "hourly-stream":
        writers.append(hourly.hourly_stream(posts_stream, args.out, ranking_ckpt, args.top_n,
                                            args.batch_seconds, args.watermark_seconds))
    elif args.command == "closed-hours-stream":
        writers.append(closed_hour_top_stream(posts_stream, args.out, ranking_ckpt, args.watermark_seconds, args.top_n))
    else:
        slide = args.slide_seconds or args.trigger_seconds
        job = idle_sliding_stream if args.close_when_idle else sliding.sliding_stream
        writers.append(job(posts_stream, args.out, ranking_ckpt, args.top_n,
                           args.window_seconds, slide, args.watermark_seconds))
    return writers


def _ingest_writers(spark, args) -> list:
    from tagjoy.streaming import ingest, sources
    lines = sources.read_raw_line_stream(spark, args.landing, args.files_per_trigger)
    return ingest.ingest_writers(lines, args.out, args.checkpoint)


def main(argv=None) -> None:
    """Run one command: a batch query to a new output folder, or stream jobs until stopped."""
    args = parser().parse_args(argv)
    from tagjoy.session import build_session
    spark = build_session(args.master, f"tagjoy-{args.command}")
    if args.command == "batch":
        # An existing output folder is an error: the launcher never removes what it was pointed at.
        BATCH_QUERIES[args.query](spark, args.tables).write.mode("errorifexists").parquet(args.out)
        return
    from tagjoy.streaming import sources
    from tagjoy.streaming.watermark import current_batch_watermark
    writers = _ingest_writers(spark, args) if args.command == "ingest-stream" else _ranking_writers(spark, args)
    with current_batch_watermark(spark) if args.command == "closed-hours-stream" else nullcontext():
        if args.available_now:
            for writer in writers:
                sources.run_to_completion(writer)
            return
        for writer in writers:
            writer.trigger(processingTime=f"{args.trigger_seconds} seconds").start()
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
