"""Text of the market report: the statistics block, the analyst prompt and the Markdown page.

The line formats below are the report's published layout, so downstream readers can parse
them. Numbers are rounded half away from zero on their shortest decimal form; a null prints
``n/a``.
"""

from pyspark.sql import Column, functions as F

from candlekit.operators.indicators import trend_label

# Labels of the statistics block, in the order they are printed.
TOTAL_LABEL = "Total Stocks Analyzed: "
AVERAGE_LABEL = "Average Volatility: "
BULLISH_LABEL = "Bullish Stocks: "
BEARISH_LABEL = "Bearish Stocks: "
LEADERBOARD_TITLE = "Top {k} Most Volatile Stocks:"

# Fixed lines of the Markdown report, in page order.
REPORT_TITLE = "# Daily Stock Market Summary"
DATE_PREFIX = "**Date:** "
NARRATIVE_HEADING = "## AI Analysis"
STATISTICS_HEADING = "## Raw Statistics"

# Request sent to the text generator; {statistics} is replaced by the statistics block.
ANALYST_PROMPT = (
    "{statistics}\n\n"
    "Turn this table into a risk note of at most 120 words for people who hold these symbols overnight.\n"
    "1. Headline: the share of symbols with a rising trend, as a percentage.\n"
    "2. One line for each symbol in the list: its volatility as a multiple of the average, and by how many "
    "percent MA5 lies above or below MA15.\n"
    "3. Name the symbol with the widest gap between the two averages.\n"
    "Compute every number from the table. Give no reasons, forecasts or advice; write \"n/a\" where a figure is missing."
)


def fixed(value: Column, places: int) -> Column:
    """Number with a fixed count of decimals, or ``n/a`` for null."""
    return F.when(value.isNull(), F.lit("n/a")).otherwise(
        F.format_string(f"%.{places}f", F.round(value.cast("double"), places)))


def leaderboard_line(symbol: Column, vol_5: Column, signal: Column, ma_5: Column, ma_15: Column) -> Column:
    return F.concat(
        F.lit("- "), symbol, F.lit(": vol="), fixed(vol_5, 4), F.lit(", trend="), trend_label(signal),
        F.lit(", MA5="), fixed(ma_5, 2), F.lit(", MA15="), fixed(ma_15, 2),
    )


def statistics_block(total: Column, avg_vol: Column, bullish: Column, bearish: Column, lines: Column,
                     k: int) -> Column:
    """The statistics block from the four totals and an array of leaderboard lines."""
    head = F.array(
        F.concat(F.lit(TOTAL_LABEL), total.cast("string")),
        F.concat(F.lit(AVERAGE_LABEL), fixed(avg_vol, 4)),
        F.concat(F.lit(BULLISH_LABEL), bullish.cast("string")),
        F.concat(F.lit(BEARISH_LABEL), bearish.cast("string")),
        F.lit(""),
        F.lit(LEADERBOARD_TITLE.format(k=k)),
    )
    return F.array_join(F.concat(head, F.coalesce(lines, F.array().cast("array<string>"))), "\n")


def analyst_prompt(statistics: Column) -> Column:
    before, after = ANALYST_PROMPT.split("{statistics}")
    return F.concat(F.lit(before), statistics, F.lit(after))


def markdown_report(date_text: Column, narrative: Column, statistics: Column) -> Column:
    return F.concat_ws(
        "\n",
        F.lit(REPORT_TITLE),
        F.concat(F.lit(DATE_PREFIX), date_text),
        F.lit(""),
        F.lit(NARRATIVE_HEADING),
        narrative,
        F.lit(""),
        F.lit(STATISTICS_HEADING),
        statistics,
    )


def briefing_prompt(date: Column, candles: Column, symbols: Column, max_ratio: Column, top_symbols: Column) -> Column:
    """A day's volatility anomalies in one line, and what the text generator should make of them."""
    figures = F.format_string(
        "On %s, %d candles of %d symbols were far more volatile than usual, up to %s times; most of all %s.",
        date, candles, symbols, fixed(max_ratio, 1), F.array_join(top_symbols, ", "))
    return F.concat(figures, F.lit("\nSay in two sentences how wide and how strong these moves were. Use only the figures above."))


def first_line(text: str) -> str:
    return text.split("\n", 1)[0]
