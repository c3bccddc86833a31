"""Positional layouts of the pipe-delimited promotion logs.

Every log line is a list of text fields separated by ``|`` with no header,
quoting or escaping. A layout is the ordered list of field names; its length
is the only validation a line gets (see ``sources.logs.filter_field_count``).
Column names in DataFrames are the snake-case form of the layout names.
"""

from __future__ import annotations

import re
from dataclasses import dataclass


def snake(name: str) -> str:
    """camelCase layout name to the snake_case column name (``tyopenId`` -> ``tyopen_id``)."""
    return re.sub(r"(?<!^)(?=[A-Z])", "_", name).lower()


@dataclass(frozen=True)
class Layout:
    name: str
    fields: tuple[str, ...]

    @property
    def size(self) -> int:
        return len(self.fields)

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(snake(f) for f in self.fields)

    def index(self, column: str) -> int:
        """0-based position of a field, by layout name or snake-case column name."""
        if column in self.fields:
            return self.fields.index(column)
        return self.columns.index(column)


# Prize log: 42 fields, in the order the prize jobs write them.
PRIZE = Layout(
    "prize",
    (
        "serviceId", "logTime", "logid", "eid", "ecode", "ename", "prizeOrderId", "barcode",
        "activityId", "activityName", "prizeAmount", "prizeIntegration", "productId",
        "productName", "prizeType", "prizeTypeName", "isType", "isTypeName", "userId",
        "userName", "openId", "isStatus", "isStatusName", "isPrize", "isPrizeName", "prizeId",
        "prizeName", "createTime", "acceptTime", "getTime", "isFirstGet", "isFirstGetName",
        "payOpenId", "redBagType", "redBagTypeName", "isActive", "isActiveName", "dealerId",
        "dealerName", "shopId", "shopName", "tyopenId",
    ),
)

# Reward log (prizes earned by a number of scans): 23 fields.
REWARD = Layout(
    "reward",
    (
        "serviceId", "logTime", "logid", "eid", "ecode", "ename", "scan_code_order_id",
        "scan_time_prize_id", "scan_time_prize_name", "user_id", "status", "status_name",
        "use_scan_time", "scan_time_prize_type", "scan_time_prize_amount", "name", "tel",
        "address", "post_code", "create_time", "update_time", "duijiang_status", "tyopenId",
    ),
)

# Scan log: 23 fields; the last one is the scanning device's user agent.
SCAN = Layout(
    "scan",
    (
        "serviceId", "logTime", "logid", "eid", "ecode", "ename", "barcode", "barcodeType",
        "productId", "productName", "scanTime", "lng", "lat", "type", "phoneInfo", "openId",
        "ipaddress", "codeStatus", "isFirst", "activityId", "activityName", "tyopenId",
        "useragent",
    ),
)

# User profile log: 27 fields.
USER = Layout(
    "user",
    (
        "serviceId", "logTime", "logid", "eid", "ecode", "ename", "customerId", "customerCode",
        "customerName", "phone", "activityId", "activityName", "type", "createTime",
        "updateTime", "openId", "payOpenId", "headIcon", "nickName", "birthYear",
        "birthProvince", "birthCity", "nowProvince", "nowCity", "sex", "tyopenId", "createIp",
    ),
)

# Member-points log: 14 fields.
POINTS = Layout(
    "points",
    (
        "serviceId", "logTime", "logId", "ecode", "ename", "userId", "activityId", "source",
        "sourcename", "score", "time", "openid", "tyopenid", "ip",
    ),
)

# Page-loss (funnel) line: 8 fields; the first six are the key.
PAGE_LOSS = Layout(
    "page_loss",
    ("enterprise", "activityId", "prizeId", "flowCode", "pageCode", "month", "count", "lost"),
)

# Web access log: at least 6 fields; field 5 is the user agent.
ACCESS_MIN_FIELDS = 6
ACCESS_AGENT_INDEX = 5

LAYOUTS = {layout.name: layout for layout in (PRIZE, REWARD, SCAN, USER, POINTS, PAGE_LOSS)}
