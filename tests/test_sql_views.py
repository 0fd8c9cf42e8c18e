"""The registered views, read with SQL, against rows worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from logis.plans.price_jobs import PRICE_SCHEMA
from logis.plans.rate_jobs import FORECAST_SCHEMA
from logis.plans.sql_views import register_views


def test_views_answer_sql(spark):
    april, may, june = dt.datetime(2025, 4, 1), dt.date(2025, 5, 1), dt.date(2025, 6, 1)
    prices = spark.createDataFrame(
        [
            ("75001", 2024, None, "maison", 3100.0, 3000.0, 5, "DVF", april),
            ("75001", 2024, 1, "maison", 3100.0, 9000.0, 2, "DVF", april),
            ("75001", 2025, None, "maison", 3300.0, 3200.0, 4, "DVF", april),
            ("75002", 2025, None, "maison", 4100.0, 4000.0, 6, "DVF", april),
        ],
        PRICE_SCHEMA,
    )
    communes = spark.createDataFrame(
        [("75001", "Paris 1er", "75", None, 16000, 48.86, 2.33), ("75002", "Paris 2e", "75", None, 21000, 48.87, 2.34)],
        "code_insee string, nom string, departement string, region string, population int, latitude double, longitude double",
    )
    rates = spark.createDataFrame(
        [(may, 20, "A", D("3.3"), D("3.0"), D("3.5"), april), (may, 20, "B", D("3.5"), D("3.1"), D("3.6"), april)],
        "date_obs date, duree_ans smallint, source string, taux_moyen decimal(5,3), taux_min decimal(5,3), taux_max decimal(5,3), scraped_at timestamp",
    )
    yields = spark.createDataFrame([(dt.date(2025, 5, 15), D("3.1"), april)], "date_obs date, valeur decimal(6,3), updated_at timestamp")
    forecasts = spark.createDataFrame([(june, 20, "model", D("3.4"), D("3.2"), D("3.6"), may)], FORECAST_SCHEMA)
    register_views(prices, communes, rates, yields, forecasts)

    def rows(query):
        return [tuple(r) for r in spark.sql(query).collect()]

    assert rows("select code_insee, annee, prix_m2_median from v_prix_recents") == [("75001", 2025, 3200.0), ("75002", 2025, 4000.0)]
    assert rows(
        "select nb_communes, prix_m2_median_moyen, prix_m2_min, prix_m2_max, total_transactions from v_prix_departement where annee = 2025"
    ) == [(2, 3600.0, 3200.0, 4000.0, 10)]
    assert rows("select taux_moyen, taux_min, taux_max, oat_10ans, spread_oat from v_taux_avec_oat") == [
        (D("3.4"), D("3.0"), D("3.6"), D("3.1"), D("0.3"))
    ]
    assert [r[:2] for r in rows("select type, date_obs from v_taux_et_predictions")] == [
        ("historique", may), ("historique", may), ("prediction", june)
    ]
    assert rows("select source, communes, transactions from v_pipeline_status") == [
        ("DVF 2025", 2, 10), ("DVF 2024", 1, 7), ("OAT", None, 1), ("Taux crédit", None, 2)
    ]
