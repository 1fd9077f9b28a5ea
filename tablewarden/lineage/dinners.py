"""The dinner pipeline: builds `dinner` from the menu and `price` from recipe prices, joined into `dinner_price`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.draws import DEFAULT_SEED, SeededRandom
from tablewarden.operators.joins import fan_out_join
from tablewarden.schemas import MENU
from tablewarden.sources.stored_table import StoredTable
from tablewarden.sources.warehouse import Warehouse

_MAX_PRICE_CENTS = 1_000


def generate_prices(menu: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate a synthetic price from 0.00 to 10.00 per menu recipe, determined only by the recipe ID and seed."""
    cents = SeededRandom(F.col("recipe_id"), seed).below("price", _MAX_PRICE_CENTS + 1)
    return menu.select("recipe_id").dropna().distinct().withColumn("price", cents / 100)


def reload_menu(warehouse: Warehouse, menu: DataFrame) -> StoredTable:
    """Truncate and reload the `menu` table, matching columns by name."""
    table = warehouse.table("menu").create(MENU)
    table.truncate()
    table.append(menu)
    return table


def build_dinner_prices(
    warehouse: Warehouse, menu: DataFrame, recipe_prices: DataFrame
) -> StoredTable:
    """Write each dinner joined to all its recipe's prices. `price` is overwritten; `dinner` is only created once."""
    full_menu = F.expr("app || ' + ' || main || ' + ' || desert").alias("full_menu")
    dinner = warehouse.table("dinner").create_as(menu.select("recipe_id", full_menu))
    price = warehouse.table("price")
    price.overwrite(recipe_prices)
    dinner_price = warehouse.table("dinner_price")
    dinner_price.overwrite(fan_out_join(dinner.read(), price.read(), "recipe_id"))
    return dinner_price
