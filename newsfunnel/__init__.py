"""newsfunnel: Spark jobs that monitor a news-classification pipeline.

Stories are discovered on news platforms and scored for a project; stories
above the project's threshold are posted to an alerts service, whose articles
are grouped into article events that reviewers judge relevant or not.  The
package turns those tables into daily volumes, delivery backlogs, score
histograms, relevance breakdowns, top-k lists, headlines, exports and
streaming counters, all as lazy Spark DataFrames.
"""

__version__ = "0.1.0"
