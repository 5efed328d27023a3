"""Registry of queries by name.

Each query takes a SparkSession and a warehouse directory and returns a DataFrame.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from siftmill.plans.access import queries as access
from siftmill.plans.applog import queries as applog
from siftmill.plans.catalogue import queries as catalogue
from siftmill.plans.channels import queries as channels
from siftmill.plans.documents import queries as documents
from siftmill.plans.gateway import queries as gateway
from siftmill.plans.hr import queries as hr
from siftmill.plans.orders import queries as orders
from siftmill.plans.sales import queries as sales
from siftmill.plans.staff import queries as staff
from siftmill.streaming import queries as streams

_DOMAIN_MODULES = (
    access,
    applog,
    catalogue,
    channels,
    documents,
    gateway,
    hr,
    orders,
    sales,
    staff,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (*_DOMAIN_MODULES, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
