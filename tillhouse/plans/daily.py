"""Pipeline plans for the shop. To add a resource or summary, write its transform or query and add an entry here."""

from pyspark.sql.types import DecimalType

from tillhouse.plans.entries import Resource, Summary, TypedLoad
from tillhouse.plans.sql_steps import sql_query
from tillhouse.shop import records, specs, summaries, transforms

USERS = Resource(
    name="users",
    spec=specs.USER_SPEC,
    record_schema=(
        "id bigint, firstName string, lastName string, gender string, age bigint, "
        "address struct<address: string, city: string, postalCode: string>"
    ),
    transform=transforms.user_rows,
    table_schema=(
        "user_id bigint, first_name string, last_name string, gender string, age bigint, "
        "street string, city string, postal_code string"
    ),
)
PRODUCTS = Resource(
    name="products",
    spec=specs.PRODUCT_SPEC,
    record_schema="id bigint, title string, category string, brand string, price decimal(38,9)",
    transform=transforms.product_rows,
    table_schema="product_id bigint, name string, category string, brand string, price decimal(38,9)",
)
CARTS = Resource(
    name="carts",
    spec=specs.CART_SPEC,
    record_schema=(
        "id bigint, userId bigint, products array<struct<id: bigint, quantity: bigint, price: decimal(38,9)>>"
    ),
    transform=transforms.cart_line_rows,
    table_schema=(
        "cart_id bigint, user_id bigint, product_id bigint, quantity bigint, "
        "price decimal(38,9), total_cart_value decimal(38,9)"
    ),
    limits={
        "total_cart_value": lambda cart: transforms.cart_total(
            cart.products, DecimalType(38, 9)
        ).isNotNull()
    },
)
RECIPES = Resource(
    name="recipes",
    spec=specs.RECIPE_SPEC,
    record_schema="id bigint, name string, difficulty string, cuisine string, userId bigint",
    transform=transforms.recipe_rows,
    table_schema="recipe_id bigint, name string, difficulty string, cuisine string, user_id bigint",
)

USER_SUMMARY = Summary(
    table="user_summary_table",
    query=summaries.summarize_users,
    depends_on=("users_table", "carts_table"),
    order_by=("user_id",),
)
CATEGORY_SUMMARY = Summary(
    table="category_summary_table",
    query=summaries.summarize_categories,
    depends_on=("products_table", "carts_table"),
    order_by=("items_sold", "total_sales"),
)
CUISINE_SUMMARY = Summary(
    table="cuisine_summary_table",
    query=summaries.summarize_cuisines,
    depends_on=("recipes_table", "carts_table"),
)
CITY_SUMMARY = Summary(
    table="city_summary_table",
    query=sql_query(
        summaries.CITY_SUMMARY_SQL, big_spending=summaries.BIG_SPENDER_THRESHOLD
    ),
    depends_on=("user_summary_table",),
    order_by=("city",),
)

# Tables that the daily run builds from the raw pages in the landing zone.
DAILY_RESOURCES = (USERS, PRODUCTS, CARTS)
DAILY_SUMMARIES = (USER_SUMMARY, CATEGORY_SUMMARY)
DAILY_PLAN = DAILY_RESOURCES + DAILY_SUMMARIES

# Builds the same tables and summaries, plus those for recipes and cities, from already typed inputs.
# These inputs are a different dataset, so the plan runs in a separate area (annex) of the warehouse.
TYPED_ANNEX = "typed"
TYPED_PLAN = (
    TypedLoad("users_table", "users", transforms.user_rows, records.is_valid_user),
    TypedLoad(
        "products_table", "products", transforms.product_rows, records.is_valid_product
    ),
    TypedLoad("carts_table", "carts", transforms.cart_line_rows, records.is_valid_cart),
    TypedLoad("recipes_table", "recipes", transforms.recipe_rows),
    USER_SUMMARY,
    CATEGORY_SUMMARY,
    CUISINE_SUMMARY,
    CITY_SUMMARY,
)
