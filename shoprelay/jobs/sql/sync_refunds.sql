SELECT * FROM refund_patches
