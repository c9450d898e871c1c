"""Codes and names that the shop's database and app use."""

# Maps order_status codes to order stages.
ORDER_STAGES = {
    "1001": "unpaid",
    "1002": "paid",
    "1003": "cancelled",
    "1004": "finished",
    "1005": "refunding",
    "1006": "refunded",
}

# Code for a positive rating in the appraise column.
GOOD_RATING = "1201"

# Source tables whose inserts produce SKU events.
CARTS = "cart_info"
FAVOURITES = "favor_info"
REFUNDS = "order_refund_info"
COMMENTS = "comment_info"
SKU_EVENT_TABLES = (CARTS, FAVOURITES, REFUNDS, COMMENTS)

# Page IDs of the purchase funnel, in order.
PRODUCT_PAGE = "good_detail"
CART_PAGE = "cart"
CHECKOUT_PAGE = "trade"
PAYMENT_PAGE = "payment"
