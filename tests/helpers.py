import datetime as dt
import json

D = dt.date
T = dt.datetime


def rows(df, *order):
    return [r.asDict() for r in (df.orderBy(*order) if order else df).collect()]


def price_doc(fetched, records, source_file="f.json"):
    """A price-history document as landed: JSON text of its records."""
    return (source_file, fetched, len(records), json.dumps(records))


def price_record(ts, cut, price, regular=19.99, shop=61, itad="itad-1", app=1, currency="EUR"):
    return {"steam_app_id": app, "itad_game_id": itad, "timestamp": ts, "shop": {"id": shop, "name": "Shop"},
            "deal": {"cut": cut, "price": {"amount": price, "amountInt": None if price is None else int(price * 100),
                                           "currency": currency},
                     "regular": {"amount": regular, "amountInt": int(regular * 100)}}}
