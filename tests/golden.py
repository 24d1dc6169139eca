"""A seven-passage corpus and four topics with hand-checked BM25, RM3, re-ranking and measures.

d3 and d4 are exact copies (a tie), d7 is only a stop word (empty after
analysis but counted in N), "cost" occurs in more than half of the passages
(negative idf), and q4 matches nothing.
"""

PASSAGES = [
    ("d1", "Solar panel cost"),
    ("d2", "The solar solar wind farm"),
    ("d3", "Wind turbine cost"),
    ("d4", "Wind turbine cost"),
    ("d5", "Panel repair cost guide"),
    ("d6", "Battery storage cost"),
    ("d7", "The"),
]
TOPICS = [("q1", "solar panel"), ("q2", "turbine"), ("q3", "cost"), ("q4", "zzz")]
QRELS = [
    ("q1", "d1", 1, "0"), ("q1", "d5", 2, "0"), ("q1", "d2", 0, "0"),
    ("q2", "d4", 1, "0"),
    ("q3", "d1", 1, "0"), ("q3", "d2", 1, "0"),
    ("q4", "d6", 1, "0"),
]

BM25_RUN = {
    "q1": [("d1", 2.229406), ("d2", 1.405903), ("d5", 0.977542)],
    "q2": [("d3", 1.114703), ("d4", 1.114703)],
    "q3": [("d5", -0.977542), ("d1", -1.114703), ("d3", -1.114703), ("d4", -1.114703), ("d6", -1.114703)],
}
MEASURES = {
    "q1": (1.0, 0.760188, 1.0),
    "q2": (0.5, 0.630930, 1.0),
    "q3": (0.5, 0.386853, 0.5),
    "q4": (0.0, 0.0, 0.0),
}
MEANS = {"rr_at_10": 0.5, "ndcg_at_10": 0.444493, "recall_at_100": 0.625}

RM3_Q1_WEIGHTS = {"solar": 0.481321, "panel": 0.409339, "cost": 0.109339}
RM3_Q1_RUN = [("d1", 1.801711), ("d2", 1.405903), ("d5", 0.602474),
              ("d3", -0.277008), ("d4", -0.277008), ("d6", -0.277008)]

RERANKED_Q1 = [("d1", 3.5, "same"), ("d5", 2.0, "up"), ("d2", 1.5, "down")]
RERANKED_Q3_ORDER = ["d5", "d1", "d3", "d4", "d6"]
RERANKED_MEAN_NDCG = 0.469375
RERANK_NDCG_TEST = {"wins": 1, "losses": 0, "t": 1.0, "p_value": 0.391002}

SAMPLE_ORDER = ["q3", "q4", "q2", "q1"]
