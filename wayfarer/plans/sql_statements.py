"""Expected-result SQL (DuckDB dialect) stating what several queries return.

Each constant computes, over views named like the input tables, the same
rows as the query of the same name in :mod:`wayfarer.plans.queries`.  The
tests run both and compare; the SQL is a statement of the semantics, not a
second engine.  DuckDB's regular expressions lack look-around and Unicode
properties such as White_Space, so tokens are taken as word-character runs
that must consist of a-z only, and white space is spelled out.
"""

WS = r"[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
UPPER = r"[\p{Lu}\x{2160}-\x{216F}\x{24B6}-\x{24CF}\x{1F130}-\x{1F149}\x{1F150}-\x{1F169}\x{1F170}-\x{1F189}]"


def _clean(col: str) -> str:
    return f"lower(regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g'))"


def _grade(col: str) -> str:
    return f"(CASE {col} WHEN 'A' THEN 4 WHEN 'B' THEN 3 WHEN 'C' THEN 2 WHEN 'D' THEN 1 ELSE 2 END)"


def _decimal(col: str) -> str:
    s = f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({s} AS DOUBLE) END)"


# Every review row with a row identity, its tokens and its eight text features.
REVIEW_FEATURES_CTE = f"""
base AS (
  SELECT row_number() OVER () AS rid, r.*,
         list_filter(regexp_extract_all(lower(coalesce(review, '')), '[\\p{{L}}\\p{{N}}_]+'),
                     lambda t: regexp_full_match(t, '[a-z]+')) AS tokens
  FROM reviews r
),
lex AS (
  SELECT word,
         max(CASE polarity WHEN 'negation' THEN 3 WHEN 'positive' THEN 2 WHEN 'negative' THEN 1 ELSE 0 END) AS pol,
         bool_or(polarity = 'intensifier') AS inten
  FROM lexicon GROUP BY word
),
toks AS (
  SELECT rid, unnest(tokens) AS tok, unnest(range(1, len(tokens) + 1)) AS pos FROM base
),
coded AS (
  SELECT t.rid, t.pos, t.tok, coalesce(l.pol, 0) AS pol, coalesce(l.inten, false) AS inten
  FROM toks t LEFT JOIN lex l ON l.word = t.tok
),
walked AS (
  SELECT rid, pol,
         lag(pol) OVER (PARTITION BY rid ORDER BY pos) AS prev_pol,
         lag(inten) OVER (PARTITION BY rid ORDER BY pos) AS prev_inten
  FROM coded
),
signed AS (
  SELECT rid,
         (CASE pol WHEN 2 THEN 1.0 WHEN 1 THEN -1.0 ELSE 0.0 END)
         * (CASE WHEN coalesce(prev_inten, false) THEN 1.5 ELSE 1.0 END)
         * (CASE WHEN prev_pol = 3 THEN -1.0 ELSE 1.0 END) AS s
  FROM walked
),
senti AS (
  SELECT rid, sum(s) AS net, sum(abs(s)) AS tot FROM signed GROUP BY rid
),
hits AS (
  SELECT rid,
         count(DISTINCT CASE WHEN tok IN (SELECT word FROM lexicon WHERE polarity = 'positive') THEN tok END) AS pw,
         count(DISTINCT CASE WHEN tok IN (SELECT word FROM lexicon WHERE polarity = 'negative') THEN tok END) AS nw
  FROM toks GROUP BY rid
),
features AS (
  SELECT b.rid, b.review_id, b.destination, b.district, b.review, b.posted_at, b.ingested_at,
         CASE WHEN coalesce(s.tot, 0) > 0 THEN s.net / s.tot ELSE 0.0 END AS sentiment_score,
         CAST(coalesce(h.pw, 0) AS INTEGER) AS positive_word_count,
         CAST(coalesce(h.nw, 0) AS INTEGER) AS negative_word_count,
         CAST(coalesce(length(b.review), 0) AS INTEGER) AS review_length,
         CAST(coalesce(len(list_filter(regexp_split_to_array(b.review, '{WS}+'), lambda x: x <> '')), 0) AS INTEGER) AS word_count,
         CAST(coalesce(length(b.review) - length(replace(b.review, '!', '')), 0) AS INTEGER) AS exclamation_count,
         CAST(coalesce(length(b.review) - length(replace(b.review, '?', '')), 0) AS INTEGER) AS question_count,
         coalesce(CAST(len(regexp_extract_all(b.review, '{UPPER}')) AS DOUBLE) / greatest(length(b.review), 1), 0.0) AS caps_ratio,
         {_clean('b.district')} AS district_clean
  FROM base b LEFT JOIN senti s ON s.rid = b.rid LEFT JOIN hits h ON h.rid = b.rid
)"""

REVIEW_SENTIMENT_SQL = f"WITH {REVIEW_FEATURES_CTE} SELECT review_id, sentiment_score FROM features"
LEXICON_HITS_SQL = f"WITH {REVIEW_FEATURES_CTE} SELECT review_id, positive_word_count, negative_word_count FROM features"
TEXT_LENGTHS_SQL = f"WITH {REVIEW_FEATURES_CTE} SELECT review_id, review_length, word_count FROM features"
REVIEW_STYLE_SQL = f"WITH {REVIEW_FEATURES_CTE} SELECT review_id, exclamation_count, question_count, caps_ratio FROM features"
SENTIMENT_SUMMARY_SQL = f"""WITH {REVIEW_FEATURES_CTE}
SELECT min(sentiment_score) AS min_sentiment, max(sentiment_score) AS max_sentiment,
       avg(sentiment_score) AS mean_sentiment, count(*) AS reviews FROM features"""
REVIEW_TOKENS_SQL = f"""WITH {REVIEW_FEATURES_CTE}
SELECT b.review_id, CAST(t.pos AS INTEGER) AS pos, t.tok AS token FROM toks t JOIN base b ON b.rid = t.rid"""

ENRICHED_CTE = f"""{REVIEW_FEATURES_CTE},
enriched AS (SELECT * FROM features WHERE district_clean IS NULL OR strpos(district_clean, '"') = 0)"""

ENRICHED_REVIEWS_SQL = f"""WITH {ENRICHED_CTE}
SELECT review_id, destination, district, review, posted_at, ingested_at, district_clean, sentiment_score,
       positive_word_count, negative_word_count, review_length, word_count, exclamation_count, question_count, caps_ratio
FROM enriched"""

REVIEW_STATS_CTE = f"""{ENRICHED_CTE},
stats AS (
  SELECT destination, district_clean AS district,
         avg(sentiment_score) AS avg_sentiment, coalesce(stddev_samp(sentiment_score), 0) AS sentiment_std,
         min(sentiment_score) AS min_sentiment, max(sentiment_score) AS max_sentiment, count(*) AS review_count,
         avg(positive_word_count) AS avg_positive_words, CAST(sum(positive_word_count) AS BIGINT) AS total_positive_words,
         avg(negative_word_count) AS avg_negative_words, CAST(sum(negative_word_count) AS BIGINT) AS total_negative_words,
         avg(review_length) AS avg_review_length, coalesce(stddev_samp(review_length), 0) AS review_length_std,
         avg(word_count) AS avg_word_count, avg(exclamation_count) AS avg_exclamation,
         avg(question_count) AS avg_question, avg(caps_ratio) AS avg_caps_ratio
  FROM enriched WHERE destination IS NOT NULL AND district_clean IS NOT NULL
  GROUP BY destination, district_clean
)"""

DESTINATION_REVIEW_STATS_SQL = f"WITH {REVIEW_STATS_CTE} SELECT * FROM stats"

SENTIMENT_INDICATORS_SQL = f"""WITH {REVIEW_STATS_CTE}
SELECT destination, district, 1 - least(greatest(sentiment_std, 0), 1) AS sentiment_consistency,
       (total_positive_words + 1.0) / (total_negative_words + 1.0) AS sentiment_ratio FROM stats"""

ACCOMMODATION_STATS_SQL = f"""
SELECT district, count(Name) AS num_accommodations, coalesce(sum(Rooms), 0) AS total_rooms,
       coalesce(avg(Rooms), 0) AS avg_rooms_per_hotel, coalesce(stddev_samp(Rooms), 0) AS rooms_std,
       coalesce(avg(g), 0) AS avg_accommodation_grade, coalesce(stddev_samp(g), 0) AS grade_std,
       count(DISTINCT Type) AS accommodation_diversity
FROM (SELECT {_clean('District')} AS district, Name, Type, Rooms, {_grade('Grade')} AS g FROM accommodations)
WHERE district IS NOT NULL GROUP BY district"""

PLACE_PROFILE_SQL = f"""
SELECT district, count(Name) AS total_places, avg(g) AS avg_place_grade, coalesce(stddev_samp(g), 0) AS place_grade_std,
       count(*) FILTER (WHERE Type = 'Cafes') AS places_cafes,
       count(*) FILTER (WHERE Type = 'Craft Shops') AS places_craft_shops,
       count(*) FILTER (WHERE Type = 'Dive Centres') AS places_dive_centres,
       count(*) FILTER (WHERE Type = 'Night Markets') AS places_night_markets,
       count(*) FILTER (WHERE Type = 'Restaurants') AS places_restaurants,
       count(*) FILTER (WHERE Type = 'Spa & Wellness') AS places_spa_and_wellness,
       count(*) FILTER (WHERE Type = 'Tour Operators') AS places_tour_operators
FROM (SELECT {_clean('District')} AS district, Name, Type, {_grade('Grade')} AS g FROM places)
WHERE district IS NOT NULL GROUP BY district"""

LISTING_NUMBERS_SQL = f"""
SELECT listing_id, roomType, {_decimal('stars')} AS stars_value, {_decimal('numberOfGuests')} AS guests_value FROM listings"""

ARRIVAL_MONTHS_CTE = """
months AS (
  SELECT *, CASE lower(month) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4
    WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9
    WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END AS month_num
  FROM arrivals
)"""

NATIONAL_CONTEXT_SQL = f"""WITH {ARRIVAL_MONTHS_CTE},
lst AS ({LISTING_NUMBERS_SQL}),
rent AS (SELECT avg(stars_value) AS rental_avg_rating, count(*) AS rental_total_listings, avg(guests_value) AS rental_avg_guests,
                stddev_samp(stars_value) AS rental_rating_std, coalesce(sum(guests_value), 0) AS rental_total_capacity FROM lst),
ym AS (SELECT year, month, coalesce(sum(totalCount), 0) AS t FROM arrivals GROUP BY year, month),
mm AS (SELECT month_num, coalesce(sum(totalCount), 0) AS t FROM months WHERE month_num IS NOT NULL GROUP BY month_num),
idx AS (SELECT avg(t) / 100000.0 AS national_tourism_index FROM ym),
sea AS (SELECT stddev_samp(t) / avg(t) AS tourism_seasonality FROM mm),
rate AS (SELECT avg(dollarRate) AS avg_exchange_rate FROM arrivals)
SELECT rental_avg_rating, rental_total_listings, rental_avg_guests, rental_rating_std, rental_total_capacity,
       national_tourism_index, tourism_seasonality, avg_exchange_rate
FROM rent, idx, sea, rate"""

SCORED_CTE = f"""{REVIEW_STATS_CTE},
acc AS ({ACCOMMODATION_STATS_SQL}),
pl AS ({PLACE_PROFILE_SQL}),
wide AS (
  SELECT s.*, 1 - least(greatest(s.sentiment_std, 0), 1) AS sentiment_consistency,
         (s.total_positive_words + 1.0) / (s.total_negative_words + 1.0) AS sentiment_ratio,
         coalesce(a.num_accommodations, 0) AS num_accommodations, coalesce(a.total_rooms, 0) AS total_rooms,
         coalesce(a.avg_rooms_per_hotel, 0) AS avg_rooms_per_hotel, coalesce(a.rooms_std, 0) AS rooms_std,
         coalesce(a.avg_accommodation_grade, 0) AS avg_accommodation_grade, coalesce(a.grade_std, 0) AS grade_std,
         coalesce(a.accommodation_diversity, 0) AS accommodation_diversity,
         coalesce(p.total_places, 0) AS total_places, coalesce(p.avg_place_grade, 0) AS avg_place_grade,
         coalesce(p.place_grade_std, 0) AS place_grade_std,
         coalesce(p.places_cafes, 0) AS places_cafes, coalesce(p.places_craft_shops, 0) AS places_craft_shops,
         coalesce(p.places_dive_centres, 0) AS places_dive_centres, coalesce(p.places_night_markets, 0) AS places_night_markets,
         coalesce(p.places_restaurants, 0) AS places_restaurants, coalesce(p.places_spa_and_wellness, 0) AS places_spa_and_wellness,
         coalesce(p.places_tour_operators, 0) AS places_tour_operators
  FROM stats s LEFT JOIN acc a ON a.district = s.district LEFT JOIN pl p ON p.district = s.district
),
f AS (
  SELECT *, avg_sentiment AS f1, least(review_count, 500) AS f2, num_accommodations AS f3,
         avg_accommodation_grade AS f4, total_places AS f5, sentiment_consistency AS f6 FROM wide
),
b AS (SELECT min(f1) l1, max(f1) h1, min(f2) l2, max(f2) h2, min(f3) l3, max(f3) h3,
             min(f4) l4, max(f4) h4, min(f5) l5, max(f5) h5, min(f6) l6, max(f6) h6 FROM f),
sc AS (
  SELECT f.*,
    0.45 * (CASE WHEN h1 = l1 THEN 0.5 ELSE (f1 - l1) / (h1 - l1) END)
  + 0.15 * (CASE WHEN h2 = l2 THEN 0.5 ELSE (f2 - l2) / (h2 - l2) END)
  + 0.15 * (CASE WHEN h3 = l3 THEN 0.5 ELSE (f3 - l3) / (h3 - l3) END)
  + 0.10 * (CASE WHEN h4 = l4 THEN 0.5 ELSE (f4 - l4) / (h4 - l4) END)
  + 0.10 * (CASE WHEN h5 = l5 THEN 0.5 ELSE (f5 - l5) / (h5 - l5) END)
  + 0.05 * (CASE WHEN h6 = l6 THEN 0.5 ELSE (f6 - l6) / (h6 - l6) END) AS experience_score
  FROM f, b
),
scored AS (
  SELECT destination, district, experience_score,
         CASE WHEN experience_score >= 0.65 THEN 'Excellent' WHEN experience_score >= 0.45 THEN 'Good'
              WHEN experience_score >= 0.25 THEN 'Average' ELSE 'Poor' END AS experience_category,
         CASE WHEN experience_score >= 0.65 THEN 3 WHEN experience_score >= 0.45 THEN 2
              WHEN experience_score >= 0.25 THEN 1 ELSE 0 END AS experience_class,
         avg_sentiment, review_count, num_accommodations, total_places, avg_accommodation_grade, sentiment_std
  FROM sc
)"""

EXPERIENCE_CLASSES_SQL = f"WITH {SCORED_CTE} SELECT destination, district, experience_score, experience_category, experience_class FROM scored"

DESTINATION_DISTRICT_FEATURES_SQL = f"""WITH {REVIEW_STATS_CTE},
acc AS ({ACCOMMODATION_STATS_SQL}),
pl AS ({PLACE_PROFILE_SQL})
SELECT s.destination, s.district, coalesce(a.num_accommodations, 0) AS num_accommodations,
       coalesce(a.avg_accommodation_grade, 0) AS avg_accommodation_grade, coalesce(p.total_places, 0) AS total_places,
       a.district IS NOT NULL AS has_accommodations, p.district IS NOT NULL AS has_places
FROM stats s LEFT JOIN acc a ON a.district = s.district LEFT JOIN pl p ON p.district = s.district"""

CLEAN_DISTRICTS_SQL = f"""
WITH raw AS (
  SELECT 'reviews' AS source, district AS district_raw FROM reviews
  UNION ALL SELECT 'accommodations', District FROM accommodations
  UNION ALL SELECT 'places', District FROM places
)
SELECT source, district_raw, {_clean('district_raw')} AS district_clean,
       strpos({_clean('district_raw')}, '"') > 0 AS malformed, count(*) AS rows
FROM raw WHERE district_raw IS NOT NULL GROUP BY source, district_raw"""

GRADE_CODES_SQL = f"""
WITH raw AS (SELECT 'accommodations' AS source, Grade AS grade FROM accommodations
             UNION ALL SELECT 'places', Grade FROM places)
SELECT source, grade, CAST({_grade('grade')} AS INTEGER) AS grade_numeric, count(*) AS rows FROM raw GROUP BY source, grade"""

ARRIVAL_MONTHS_SQL = f"WITH {ARRIVAL_MONTHS_CTE} SELECT originCountry, year, month, CAST(month_num AS INTEGER) AS month_num FROM months"

ARRIVAL_MONTHLY_TOTALS_SQL = """
SELECT year, month, CAST(coalesce(sum(totalCount), 0) AS BIGINT) AS total_arrivals, count(DISTINCT originCountry) AS countries
FROM arrivals GROUP BY year, month"""

ARRIVAL_TOTALS_SQL = """
SELECT CAST(coalesce(sum(totalCount), 0) AS BIGINT) AS total_arrivals, avg(dollarRate) AS avg_dollar_rate,
       avg(apparent_temperature_mean_celcius) AS avg_temperature FROM arrivals"""

TOURIST_BY_COUNTRY_SQL = """
SELECT originCountry AS country, CAST(coalesce(sum(totalCount), 0) AS BIGINT) AS total_tourists,
       avg(totalCount) AS avg_monthly_tourists, avg(consumerPriceIndex) AS home_cpi
FROM arrivals WHERE originCountry IS NOT NULL GROUP BY originCountry"""

TOP_SOURCE_COUNTRIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_tourists DESC, country) AS INTEGER) AS rank, country, total_tourists
FROM ({TOURIST_BY_COUNTRY_SQL}) ORDER BY total_tourists DESC, country LIMIT 5"""

ARRIVAL_SEASONALITY_SQL = f"""WITH {ARRIVAL_MONTHS_CTE},
mm AS (SELECT CAST(month_num AS INTEGER) AS month_num, CAST(coalesce(sum(totalCount), 0) AS BIGINT) AS arrivals
       FROM months WHERE month_num IS NOT NULL GROUP BY month_num)
SELECT month_num, arrivals, (SELECT stddev_samp(arrivals) / avg(arrivals) FROM mm) AS seasonality FROM mm"""

LISTING_STATS_BY_ROOM_TYPE_SQL = f"""
SELECT roomType, avg(stars_value) AS avg_stars, count(stars_value) AS rated_listings, avg(guests_value) AS avg_guests,
       coalesce(sum(guests_value), 0) AS total_guests
FROM ({LISTING_NUMBERS_SQL}) WHERE roomType IS NOT NULL GROUP BY roomType"""

PLACE_TYPE_COUNTS_SQL = f"""
SELECT district, places_cafes, places_craft_shops, places_dive_centres, places_night_markets, places_restaurants,
       places_spa_and_wellness, places_tour_operators FROM ({PLACE_PROFILE_SQL})"""

DATASET_PROFILE_SQL = """
WITH t AS (
  SELECT 'reviews' AS table_name, (SELECT count(*) FROM reviews) AS rows,
         (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'reviews') AS columns
  UNION ALL SELECT 'accommodations', (SELECT count(*) FROM accommodations),
         (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'accommodations')
  UNION ALL SELECT 'places', (SELECT count(*) FROM places),
         (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'places')
  UNION ALL SELECT 'listings', (SELECT count(*) FROM listings),
         (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'listings')
  UNION ALL SELECT 'arrivals', (SELECT count(*) FROM arrivals),
         (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'arrivals')
)
SELECT table_name, rows, columns FROM t
UNION ALL SELECT 'total', CAST(sum(rows) AS BIGINT), CAST(NULL AS INTEGER) FROM t"""

DESTINATION_MONTHLY_SENTIMENT_SQL = f"""WITH {ENRICHED_CTE}
SELECT destination, district_clean AS district, CAST(date_trunc('month', posted_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS reviews, avg(sentiment_score) AS mean_sentiment
FROM enriched WHERE district_clean IS NOT NULL AND destination IS NOT NULL AND posted_at IS NOT NULL
GROUP BY destination, district_clean, month"""

DUPLICATE_REVIEWS_SQL = f"""
WITH d AS (SELECT review_id, count(*) AS deliveries FROM reviews GROUP BY review_id),
t AS (SELECT DISTINCT review_id, review FROM reviews WHERE review IS NOT NULL AND NOT regexp_full_match(review, '{WS}*')),
c AS (SELECT review, count(DISTINCT review_id) AS copies FROM t GROUP BY review),
rc AS (SELECT t.review_id, max(c.copies) AS copies FROM t JOIN c USING (review) GROUP BY t.review_id)
SELECT d.review_id, d.deliveries, coalesce(rc.copies, 1) AS copies
FROM d LEFT JOIN rc USING (review_id) WHERE d.deliveries > 1 OR coalesce(rc.copies, 1) > 1"""

HEAVY_HITTER_DESTINATIONS_SQL = f"""
WITH c AS (SELECT destination FROM reviews
           WHERE {_clean('district')} IS NOT NULL AND strpos({_clean('district')}, '"') = 0 AND destination IS NOT NULL)
SELECT destination, count(*) / (SELECT count(*) FROM c) AS share FROM c GROUP BY destination
HAVING count(*) / (SELECT count(*) FROM c) >= 0.01"""

LATE_REVIEW_AUDIT_SQL = """
WITH r AS (
  SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at) AS k FROM reviews)
  WHERE k = 1 AND posted_at IS NOT NULL
),
w AS (
  SELECT *, max(posted_at) OVER (ORDER BY ingested_at, review_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 7 DAY AS watermark
  FROM r
)
SELECT review_id, destination, district, posted_at, ingested_at, watermark,
       (epoch_us(ingested_at) - epoch_us(posted_at)) / 3.6e9 AS delay_hours
FROM w WHERE posted_at < watermark"""

# Reports over the scored table.

CATEGORY_DISTRIBUTION_SQL = f"""WITH {SCORED_CTE},
cats AS (SELECT * FROM (VALUES ('Excellent', 3), ('Good', 2), ('Average', 1), ('Poor', 0)) v(experience_category, experience_class))
SELECT c.experience_category, CAST(c.experience_class AS INTEGER) AS experience_class,
       count(s.destination) AS destinations,
       count(s.destination) * 100.0 / (SELECT count(*) FROM scored) AS percent
FROM cats c LEFT JOIN scored s ON s.experience_category = c.experience_category
GROUP BY c.experience_category, c.experience_class"""

CATEGORY_BY_DISTRICT_SQL = f"""WITH {SCORED_CTE}
SELECT district, experience_category, count(*) AS destinations,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY district) AS percent
FROM scored GROUP BY district, experience_category"""

SCORE_SUMMARY_SQL = f"""WITH {SCORED_CTE}
SELECT count(*) AS destinations, count(DISTINCT district) AS districts, avg(experience_score) AS mean_score,
       stddev_samp(experience_score) AS std_score, min(experience_score) AS min_score, max(experience_score) AS max_score
FROM scored"""

SCORE_HISTOGRAM_SQL = f"""WITH {SCORED_CTE},
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 26)),
c AS (SELECT CAST(least(greatest(floor(experience_score * 25) + 1, 1), 25) AS INTEGER) AS bin, count(*) AS n FROM scored GROUP BY 1)
SELECT b.bin, (b.bin - 1) / 25.0 AS bin_low, b.bin / 25.0 AS bin_high, coalesce(c.n, 0) AS destinations
FROM bins b LEFT JOIN c USING (bin)"""

OVERVIEW_KPIS_SQL = f"""WITH {SCORED_CTE}
SELECT (SELECT count(*) FROM scored) AS destinations, (SELECT count(DISTINCT district) FROM scored) AS districts,
       (SELECT count(*) FROM scored WHERE experience_class = 3) AS excellent,
       (SELECT count(*) FROM enriched) AS cleaned_reviews"""

DASHBOARD_KPIS_SQL = f"""WITH {SCORED_CTE}
SELECT count(*) AS destinations, avg(experience_score) AS mean_score, avg(avg_sentiment) AS mean_sentiment,
       CAST(coalesce(sum(review_count), 0) AS BIGINT) AS total_reviews FROM scored"""

DISTRICT_PERFORMANCE_SQL = f"""WITH {SCORED_CTE},
d AS (SELECT district, avg(experience_score) AS mean_score, count(*) AS destinations, avg(avg_sentiment) AS mean_sentiment
      FROM scored GROUP BY district)
SELECT CAST(row_number() OVER (ORDER BY mean_score DESC, district) AS INTEGER) AS position, district, mean_score, destinations, mean_sentiment
FROM d"""

DISTRICT_SCORECARD_SQL = f"""WITH {SCORED_CTE}
SELECT district, count(*) AS destinations, avg(experience_score) AS mean_score,
       count(*) FILTER (WHERE experience_class = 3) * 100.0 / count(*) AS excellent_percent,
       count(*) FILTER (WHERE experience_class = 0) AS poor
FROM scored GROUP BY district"""

DISTINCT_DISTRICTS_SQL = f"""WITH {SCORED_CTE},
v AS (SELECT DISTINCT 'district' AS kind, district AS value FROM scored WHERE district IS NOT NULL
      UNION SELECT DISTINCT 'destination', destination FROM scored WHERE destination IS NOT NULL)
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY value COLLATE "C") AS INTEGER) AS position FROM v"""

DESTINATION_SEARCH_SQL = f"""WITH {SCORED_CTE},
m AS (SELECT * FROM scored WHERE destination IS NOT NULL AND regexp_matches(lower(destination), 'lagoon'))
SELECT CAST(row_number() OVER (ORDER BY experience_score DESC, destination COLLATE "C", district COLLATE "C") AS INTEGER) AS position,
       destination, district, experience_category, experience_score, avg_sentiment, review_count,
       (SELECT count(*) FROM m) AS matches
FROM m ORDER BY position LIMIT 50"""

DESTINATION_LOOKUP_SQL = f"""WITH {SCORED_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY destination ORDER BY district COLLATE "C") AS k,
             count(*) OVER (PARTITION BY destination) AS districts FROM scored WHERE destination IS NOT NULL)
SELECT destination, district, experience_category, experience_score, avg_sentiment, review_count, districts FROM r WHERE k = 1"""

NEEDS_ATTENTION_SQL = f"""WITH {SCORED_CTE},
r AS (SELECT district, destination, experience_score, experience_category,
             row_number() OVER (PARTITION BY district ORDER BY experience_score, destination COLLATE "C") AS position
      FROM scored WHERE experience_class <= 1)
SELECT district, CAST(position AS INTEGER) AS position, destination, experience_score, experience_category FROM r WHERE position <= 5"""

SELECT_EXEMPLARS_SQL = f"""WITH {SCORED_CTE},
o AS (SELECT *, row_number() OVER (ORDER BY destination COLLATE "C", district COLLATE "C") AS k, count(*) OVER () AS n FROM scored)
SELECT 'excellent' AS role, destination, district, experience_category FROM o
WHERE k = coalesce((SELECT min(k) FROM o WHERE experience_category = 'Excellent'), 1)
UNION ALL
SELECT 'poor', destination, district, experience_category FROM o
WHERE k = coalesce((SELECT min(k) FROM o WHERE experience_category = 'Poor'), (SELECT max(k) FROM o))"""

GAP_RECOMMENDATIONS_SQL = f"""WITH {SCORED_CTE},
bench AS (SELECT count(*) AS n, avg(avg_sentiment) AS bs, avg(num_accommodations) AS ba, avg(total_places) AS bp,
             avg(avg_accommodation_grade) AS bg, avg(review_count) AS br, avg(sentiment_std) AS bd
      FROM scored WHERE experience_category = 'Excellent'),
fired AS (
  SELECT s.destination, s.district, 1 AS rule_no, 'avg_sentiment' AS area,
         CASE WHEN b.bs - s.avg_sentiment > 0.3 THEN 'High' ELSE 'Medium' END AS priority,
         CAST(s.avg_sentiment AS DOUBLE) AS current_value, b.bs AS target_value, b.bs - s.avg_sentiment AS gap
  FROM scored s, bench b WHERE b.n > 0 AND s.avg_sentiment < b.bs
  UNION ALL SELECT s.destination, s.district, 2, 'num_accommodations', 'High', s.num_accommodations, b.ba,
         trunc(b.ba - s.num_accommodations) FROM scored s, bench b WHERE b.n > 0 AND s.num_accommodations < b.ba
  UNION ALL SELECT s.destination, s.district, 3, 'total_places', 'Medium', s.total_places, b.bp,
         trunc(b.bp - s.total_places) FROM scored s, bench b WHERE b.n > 0 AND s.total_places < b.bp
  UNION ALL SELECT s.destination, s.district, 4, 'avg_accommodation_grade', 'Medium', s.avg_accommodation_grade, b.bg,
         b.bg - s.avg_accommodation_grade FROM scored s, bench b WHERE b.n > 0 AND s.avg_accommodation_grade < b.bg
  UNION ALL SELECT s.destination, s.district, 5, 'review_count', 'Medium', s.review_count, b.br,
         trunc(b.br - s.review_count) FROM scored s, bench b WHERE b.n > 0 AND s.review_count < 0.5 * b.br
  UNION ALL SELECT s.destination, s.district, 6, 'sentiment_std', 'Low', s.sentiment_std, b.bd, NULL
         FROM scored s, bench b WHERE b.n > 0 AND s.sentiment_std > b.bd + 0.1
),
rest AS (
  SELECT s.destination, s.district,
         CASE WHEN b.n = 0 THEN 0 ELSE 7 END AS rule_no,
         CASE WHEN b.n = 0 THEN 'insufficient_data' ELSE 'maintenance' END AS area,
         CASE WHEN b.n = 0 THEN NULL ELSE 'Low' END AS priority,
         CAST(NULL AS DOUBLE) AS current_value, CAST(NULL AS DOUBLE) AS target_value, CAST(NULL AS DOUBLE) AS gap
  FROM scored s, bench b
  WHERE b.n = 0 OR NOT EXISTS (SELECT 1 FROM fired f WHERE f.destination = s.destination AND f.district = s.district)
)
SELECT destination, district, CAST(rule_no AS INTEGER) AS rule_no, area, priority,
       CAST(current_value AS DOUBLE) AS current_value, CAST(target_value AS DOUBLE) AS target_value, CAST(gap AS DOUBLE) AS gap
FROM (SELECT * FROM fired UNION ALL SELECT * FROM rest)"""

DISTRICT_GAPS_SQL = f"""WITH {SCORED_CTE},
bench AS (SELECT count(*) AS n, avg(avg_sentiment) AS bs, avg(num_accommodations) AS ba, avg(total_places) AS bp
      FROM scored WHERE experience_category = 'Excellent'),
d AS (SELECT district, avg(avg_sentiment) AS mean_sentiment, avg(num_accommodations) AS mean_accommodations,
             avg(total_places) AS mean_places FROM scored GROUP BY district)
SELECT d.district, d.mean_sentiment, d.mean_accommodations, d.mean_places,
       coalesce(b.n > 0 AND d.mean_sentiment < b.bs - 0.1, false) AS sentiment_gap,
       coalesce(b.n > 0 AND d.mean_accommodations < 0.7 * b.ba, false) AS infrastructure_gap,
       coalesce(b.n > 0 AND d.mean_places < 0.7 * b.bp, false) AS facilities_gap
FROM d, bench b"""

DISTRICT_SENTIMENT_DRIFT_SQL = f"""WITH {ENRICHED_CTE},
m AS (
  SELECT district_clean AS district, CAST(date_trunc('month', posted_at AT TIME ZONE 'UTC') AS DATE) AS month,
         count(*) AS reviews, avg(sentiment_score) AS mean_sentiment
  FROM enriched WHERE district_clean IS NOT NULL AND posted_at IS NOT NULL GROUP BY 1, 2
),
c AS (SELECT *, mean_sentiment - lag(mean_sentiment) OVER (PARTITION BY district ORDER BY month) AS change FROM m),
s AS (SELECT *, stddev_samp(change) OVER (PARTITION BY district) AS sd FROM c)
SELECT district, month, reviews, mean_sentiment, change, coalesce(sd > 0 AND change < -2.0 * sd, false) AS drop_flag FROM s"""

DESTINATION_REVIEW_VELOCITY_SQL = f"""WITH {ENRICHED_CTE},
w AS (
  SELECT destination, district_clean AS district, CAST(date_trunc('week', posted_at AT TIME ZONE 'UTC') AS DATE) AS week,
         count(*) AS reviews
  FROM enriched WHERE district_clean IS NOT NULL AND destination IS NOT NULL AND posted_at IS NOT NULL GROUP BY 1, 2, 3
),
t AS (
  SELECT *, coalesce(sum(reviews) OVER (PARTITION BY destination, district ORDER BY (week - DATE '1970-01-05') // 7
                                        RANGE BETWEEN 8 PRECEDING AND 1 PRECEDING), 0) / 8.0 AS trailing_mean
  FROM w
)
SELECT destination, district, week, reviews, trailing_mean,
       CASE WHEN trailing_mean > 0 THEN reviews / trailing_mean END AS ratio FROM t"""

LEXICON_SUGGESTIONS_SQL = f"""WITH {REVIEW_FEATURES_CTE},
once AS (SELECT review_id, min(rid) AS rid FROM base GROUP BY review_id),
kinds AS (
  SELECT o.rid, f.sentiment_score > 0 AS pos, f.sentiment_score < 0 AS neg, coalesce(s.tot, 0) = 0 AS silent
  FROM once o JOIN features f ON f.rid = o.rid LEFT JOIN senti s ON s.rid = o.rid
),
n AS (SELECT count(*) FILTER (pos) AS all_pos, count(*) FILTER (neg) AS all_neg FROM kinds),
w AS (
  SELECT t.tok AS word, count(*) FILTER (k.pos) AS p, count(*) FILTER (k.neg) AS q, count(*) FILTER (k.silent) AS s
  FROM (SELECT DISTINCT rid, tok FROM toks) t JOIN kinds k ON k.rid = t.rid
  WHERE t.tok NOT IN (SELECT word FROM lexicon) GROUP BY t.tok
),
l AS (SELECT *, ln(((p + 0.5) / (all_pos + 1)) / ((q + 0.5) / (all_neg + 1))) AS lean FROM w, n)
SELECT word, p AS positive_reviews, q AS negative_reviews, s AS silent_reviews, lean, lean / sqrt(1 / (p + 0.5) + 1 / (q + 0.5)) AS strength FROM l"""

NEXT_CLASS_TARGETS_SQL = f"""WITH {SCORED_CTE},
lower_classes AS (
  SELECT *, CASE WHEN experience_score >= 0.45 THEN 3 WHEN experience_score >= 0.25 THEN 2 ELSE 1 END AS next_class FROM sc WHERE experience_score < 0.65
),
factors AS (
  SELECT destination, district, next_class, CASE next_class WHEN 3 THEN 0.65 WHEN 2 THEN 0.45 ELSE 0.25 END - experience_score AS missing,
         unnest([{{'factor': 'avg_sentiment', 'w': 0.45::DOUBLE, 'v': f1::DOUBLE, 'lo': l1::DOUBLE, 'hi': h1::DOUBLE}},
                 {{'factor': 'review_count', 'w': 0.15::DOUBLE, 'v': f2::DOUBLE, 'lo': l2::DOUBLE, 'hi': h2::DOUBLE}},
                 {{'factor': 'num_accommodations', 'w': 0.15::DOUBLE, 'v': f3::DOUBLE, 'lo': l3::DOUBLE, 'hi': h3::DOUBLE}},
                 {{'factor': 'avg_accommodation_grade', 'w': 0.10::DOUBLE, 'v': f4::DOUBLE, 'lo': l4::DOUBLE, 'hi': h4::DOUBLE}},
                 {{'factor': 'total_places', 'w': 0.10::DOUBLE, 'v': f5::DOUBLE, 'lo': l5::DOUBLE, 'hi': h5::DOUBLE}},
                 {{'factor': 'sentiment_consistency', 'w': 0.05::DOUBLE, 'v': f6::DOUBLE, 'lo': l6::DOUBLE, 'hi': h6::DOUBLE}}], recursive := true)
  FROM lower_classes, b
),
targets AS (SELECT *, CASE WHEN hi > lo THEN v + missing / w * (hi - lo) END AS needed_value FROM factors)
SELECT destination, district, factor, next_class, v AS current_value, needed_value, coalesce(needed_value <= hi, false) AS reachable FROM targets"""

SIMILAR_DESTINATIONS_SQL = f"""WITH {ENRICHED_CTE},
named AS (
  SELECT review_id, rid, destination, district_clean AS district, lower(regexp_replace(regexp_replace(destination, '^{WS}+|{WS}+$', '', 'g'), '{WS}+', ' ', 'g')) AS name
  FROM enriched WHERE destination IS NOT NULL AND district_clean IS NOT NULL
),
spellings AS (SELECT district, name, destination, count(DISTINCT review_id) AS n FROM named GROUP BY ALL),
preferred AS (SELECT district, name, first(destination ORDER BY n DESC, destination) AS destination FROM spellings GROUP BY ALL),
once AS (SELECT review_id, min(rid) AS rid FROM named GROUP BY review_id),
used AS (
  SELECT p.destination, p.district, t.tok AS word, count(DISTINCT n.rid) AS reviews
  FROM once o JOIN named n ON n.rid = o.rid JOIN preferred p ON p.district = n.district AND p.name = n.name JOIN toks t ON t.rid = n.rid GROUP BY ALL
),
total AS (SELECT count(*) AS places FROM (SELECT DISTINCT destination, district FROM used)),
rarity AS (SELECT word, ln(any_value(places) / count(*)) AS idf FROM used, total GROUP BY word),
weights AS (SELECT destination, district, word, reviews * idf AS w FROM used JOIN rarity USING (word)),
norms AS (SELECT destination, district, sqrt(sum(w * w)) AS norm FROM weights GROUP BY ALL),
pairs AS (
  SELECT a.destination, a.district, b.destination AS other_destination, b.district AS other_district, sum(a.w * b.w) AS dot
  FROM weights a JOIN weights b ON a.word = b.word AND (a.destination, a.district) <> (b.destination, b.district) GROUP BY ALL
),
alike AS (
  SELECT p.*, dot / (x.norm * y.norm) AS similarity FROM pairs p JOIN norms x ON x.destination = p.destination AND x.district = p.district
  JOIN norms y ON y.destination = p.other_destination AND y.district = p.other_district WHERE dot > 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY destination, district ORDER BY round(similarity, 12) DESC, other_destination, other_district) AS rank FROM alike
)
SELECT destination, district, CAST(rank AS INTEGER) AS rank, other_destination, other_district, similarity FROM ranked WHERE rank <= 5"""
