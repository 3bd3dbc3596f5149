"""Linear solvers on moment summaries (run inside tasks on model-sized data).

With Z the training powers standardised by the training mean and population
deviation (scale 1 for a constant power), Z'Z = n G and Z'y = n c, where G is
the correlation-like matrix cov_kl / (s_k s_l) and c_k = cov_ky / s_k.  A
prediction is Z theta + offset with offset the training mean of y.
"""

from __future__ import annotations

import numpy as np

RCOND = 1e-15
#: Singular values of the standardised powers that count as zero, relative to the largest: their rounding error.
ROOT_RCOND = 1e-14


def scales(root: np.ndarray, d: int) -> np.ndarray:
    """Population deviation of the first ``d`` powers, 1 for a constant one; ``root`` is that of their covariance."""
    s = np.sqrt((root[:, :d] ** 2).sum(0))
    return np.where(s > 0, s, 1.0)


def standardised(root: np.ndarray, d: int) -> tuple[np.ndarray, np.ndarray]:
    """(Z, y) for degree ``d``: few rows that have the products of the standardised training rows, divided by n.

    ``root`` covers [x^1..x^P, y] with y last.
    """
    return root[:, :d] / scales(root, d), root[:, -1]


def ols(G: np.ndarray, c: np.ndarray, n: float) -> np.ndarray:
    """Minimum-norm least squares: pinv(Z'Z) Z'y."""
    return np.linalg.pinv(n * G, rcond=RCOND) @ (n * c)


def ridge(Z: np.ndarray, y: np.ndarray, n: float, lam: float = 0.0) -> np.ndarray:
    """Minimum-norm minimiser of n |y - Z theta|^2 + lam |theta|^2; every term is penalised."""
    penalty = np.sqrt(lam / n) * np.eye(Z.shape[1])
    return np.linalg.lstsq(np.vstack([Z, penalty]), np.concatenate([y, np.zeros(len(penalty))]), rcond=ROOT_RCOND)[0]


def lasso_objective(theta, G, c, var_y, lam):
    """RSS/(2n) + lam |theta|_1 on the centred target."""
    return 0.5 * (var_y - 2 * c @ theta + theta @ G @ theta) + lam * np.abs(theta).sum()


def _cd_polish(G, c, lam, theta, sweeps=2000, tol=1e-15):
    """Coordinate descent from a starting point, until coordinates settle."""
    th = theta.copy()
    diag = np.diag(G)
    for _ in range(sweeps):
        biggest = 0.0
        for j in range(len(c)):
            if diag[j] <= 0:
                th[j] = 0.0
                continue
            rho = c[j] - G[j] @ th + diag[j] * th[j]
            new = np.sign(rho) * max(abs(rho) - lam, 0.0) / diag[j]
            biggest = max(biggest, abs(new - th[j]))
            th[j] = new
        if biggest <= tol * (1 + np.abs(th).max()):
            break
    return th


def _active_solution(G, c, lam, active, signs):
    A = np.array(active, dtype=int)
    sA = np.array([signs[j] for j in active])
    inv = np.linalg.pinv(G[np.ix_(A, A)], rcond=RCOND)
    return A, inv @ c[A], inv @ sA


def _repair(G, c, lam, active, signs, usable, tol=1e-10):
    """Make (active, signs) satisfy the optimality conditions at lam.

    Drops active coefficients whose sign disagrees with their sign vector and
    adds inactive ones whose correlation exceeds lam.  Needed when several
    path events fall within rounding of one another (ill-conditioned G).
    """
    p = len(c)
    for _ in range(4 * p + 4):
        theta = np.zeros(p)
        if active:
            A, a, b = _active_solution(G, c, lam, active, signs)
            theta[A] = a - lam * b
            wrong = [(abs(theta[j]), j) for j in active if theta[j] != 0 and np.sign(theta[j]) != signs[j]]
            if wrong:
                _, j = max(wrong)
                active.remove(j)
                del signs[j]
                continue
        corr = c - G @ theta
        cand = [(abs(corr[j]), j) for j in range(p) if j not in signs and usable[j] and abs(corr[j]) > lam * (1 + tol) + 1e-15]
        if cand:
            _, j = max(cand)
            active.append(j)
            signs[j] = float(np.sign(corr[j]))
            continue
        break
    return active, signs


def lasso_path(G: np.ndarray, c: np.ndarray, lams) -> dict[float, np.ndarray]:
    """Exact lasso solutions of 0.5 t'Gt - c't + lam |t|_1 for each lam.

    Follows the piecewise-linear solution path (homotopy / LARS-lasso) from
    lam_max = max |c| downward: on each segment the active coefficients are
    affine in lam, and the segment ends where an inactive correlation reaches
    lam or an active coefficient reaches 0.  Inactive coefficients are exact
    zeros.  After each event the active set is repaired against the
    optimality conditions, and each answer is checked (and, if needed,
    polished by coordinate descent).
    """
    p = len(c)
    lams = sorted({float(v) for v in lams}, reverse=True)
    out: dict[float, np.ndarray] = {}
    if p == 0:
        return {lam: np.zeros(0) for lam in lams}
    absc = np.abs(c)
    usable = np.diag(G) > 0
    lam_max = float(np.where(usable, absc, 0.0).max())
    pending = list(lams)
    while pending and pending[0] >= lam_max:
        out[pending.pop(0)] = np.zeros(p)
    if not pending or lam_max <= 0:
        for v in pending:
            out[v] = np.zeros(p)
        return out
    j0 = int(np.argmax(np.where(usable, absc, -1)))
    active = [j0]
    signs = {j0: float(np.sign(c[j0]))}
    lam = lam_max
    steps = 0
    while pending and steps < 20 * p + 20:
        steps += 1
        A, a, b = _active_solution(G, c, lam, active, signs)
        inactive = [j for j in range(p) if j not in signs and usable[j]]
        best = 0.0
        event = None
        floor = 1e-15 * lam_max
        for j in inactive:
            alpha = c[j] - G[j, A] @ a
            beta = G[j, A] @ b
            for sgn in (1.0, -1.0):
                den = sgn - beta
                if abs(den) < 1e-300:
                    continue
                cand = alpha / den
                if floor < cand < lam and cand > best:
                    best, event = cand, ("join", j, sgn)
        for idx, j in enumerate(active):
            if b[idx] != 0:
                cand = a[idx] / b[idx]
                if floor < cand < lam and cand > best:
                    best, event = cand, ("drop", j, 0.0)
        lam_next = best
        while pending and pending[0] >= lam_next:
            t = pending.pop(0)
            th = np.zeros(p)
            th[A] = a - t * b
            out[t] = th
        if event is None or not pending:
            break
        kind, j, sgn = event
        if kind == "join":
            active.append(j)
            signs[j] = sgn
        else:
            active.remove(j)
            del signs[j]
        lam = lam_next
        active, signs = _repair(G, c, lam, active, signs, usable)
        if not active:
            j0 = int(np.argmax(np.where(usable, np.abs(c), -1)))
            active, signs = [j0], {j0: float(np.sign(c[j0]))}
    for t in pending:
        act, sg = _repair(G, c, t, list(active), dict(signs), usable)
        th = np.zeros(p)
        if act:
            A, a, b = _active_solution(G, c, t, act, sg)
            th[A] = a - t * b
        out[t] = th
    for t, th in out.items():
        if not kkt_ok(G, c, t, th):
            act = [j for j in range(p) if th[j] != 0]
            act, sg = _repair(G, c, t, act, {j: float(np.sign(th[j])) for j in act}, usable)
            fixed = np.zeros(p)
            if act:
                A, a, b = _active_solution(G, c, t, act, sg)
                fixed[A] = a - t * b
            if lasso_objective(fixed, G, c, 0.0, t) <= lasso_objective(th, G, c, 0.0, t):
                th = fixed
            if not kkt_ok(G, c, t, th):
                polished = _cd_polish(G, c, t, th, sweeps=100)
                if lasso_objective(polished, G, c, 0.0, t) <= lasso_objective(th, G, c, 0.0, t):
                    th = polished
        out[t] = th + 0.0
    return out


def kkt_ok(G, c, lam, theta, tol=1e-9) -> bool:
    """Optimality of a lasso solution: |c - G t| <= lam off the support, = lam sign(t) on it."""
    gt = G @ theta
    corr = c - gt
    on = theta != 0
    scale = tol * max(1.0, lam, float(np.abs(c).max(initial=0.0)), float((np.abs(G) @ np.abs(theta)).max(initial=0.0)))
    if np.any(np.abs(corr[~on]) > lam + scale):
        return False
    return bool(np.all(np.abs(corr[on] - lam * np.sign(theta[on])) <= scale))


# ---------------------------------------------------------------- update rules

RULES = ("plain", "momentum", "adagrad", "rmsprop", "adam")
LINEAR_DEFAULTS = {
    "plain": {"eta": 0.01, "max_iter": 1000},
    "momentum": {"eta": 0.01, "max_iter": 1000, "mu": 0.3},
    "adagrad": {"eta": 0.01, "max_iter": 1000, "eps": 1e-7},
    "rmsprop": {"eta": 1e-3, "max_iter": 50000, "rho": 0.99, "eps": 1e-8},
    "adam": {"eta": 0.01, "max_iter": 1000, "b1": 0.9, "b2": 0.999, "eps": 1e-8},
}

# Stop tests per (family, rule), tested in this order.
STOPS = {
    ("ols", "plain"): ["close"], ("ols", "momentum"): ["close"], ("ols", "adagrad"): ["close"],
    ("ols", "rmsprop"): ["grad5", "step", "rel"], ("ols", "adam"): ["grad6", "step"],
    ("ridge", "plain"): ["close"], ("ridge", "momentum"): ["close"], ("ridge", "adagrad"): ["abs_step"],
    ("ridge", "rmsprop"): ["grad5", "step", "rel"], ("ridge", "adam"): ["grad6", "step"],
    ("lasso", "plain"): ["close"], ("lasso", "momentum"): ["cost"], ("lasso", "adagrad"): ["abs_step"],
    ("lasso", "rmsprop"): ["grad5", "step", "rel"], ("lasso", "adam"): ["grad6", "step"],
}


def gradient_fit(family: str, rule: str, G: np.ndarray, c: np.ndarray, n: np.ndarray, lam: np.ndarray,
                 var_y: np.ndarray, mean_y: np.ndarray, eta: np.ndarray | None = None,
                 max_iter: int | None = None):
    """Full-batch gradient fits of many problems at once, all under one rule.

    G (B,d,d), c (B,d) are standardised moments (padded with zeros to one d);
    the gradient never needs the rows again: Z'(Z theta - y) = n (G theta - c).
    Problems that stop are dropped from the working arrays.
    Returns theta (B,d), iterations (B,), status (B,) in
    {'converged', 'max_iterations', 'diverged'}.
    """
    B, d = c.shape
    cfg = LINEAR_DEFAULTS[rule]
    eta = np.full(B, cfg["eta"]) if eta is None else np.asarray(eta, float)
    max_iter = int(cfg["max_iter"] if max_iter is None else max_iter)
    stops = STOPS[(family, rule)]
    if family == "ols":
        alpha, beta = np.full(B, 2.0), np.zeros(B)
    elif family == "ridge":
        alpha, beta = 2.0 * np.asarray(n, float), 2.0 * np.asarray(lam, float)
    else:
        alpha, beta = np.ones(B), np.zeros(B)
    is_lasso = family == "lasso"
    out_theta = np.zeros((B, d))
    out_iter = np.full(B, max_iter, dtype=np.int64)
    out_status = np.array(["max_iterations"] * B, dtype=object)

    ids = np.arange(B)
    Gw, cw = G.copy(), c.copy()
    al, be = alpha[:, None], beta[:, None]
    e = eta[:, None]
    lam_w = np.asarray(lam, float)
    thr_base = e * lam_w[:, None]
    vy, my = np.asarray(var_y, float), np.asarray(mean_y, float)
    theta = np.zeros((B, d))
    s1 = np.zeros((B, d))
    s2 = np.zeros((B, d))
    grad_tol = 1e-5 if "grad5" in stops else (1e-6 if "grad6" in stops else None)

    def quad(th):
        gt = np.matmul(Gw, th[:, :, None])[:, :, 0]
        return gt, (th * gt).sum(1)

    gt0, q0 = quad(theta)
    j_prev = vy + my**2 - 2 * (cw * theta).sum(1) + q0
    cost_prev = 0.5 * (vy - 2 * (cw * theta).sum(1) + q0) + lam_w * np.abs(theta).sum(1)
    gt = gt0
    with np.errstate(all="ignore"):
        for t in range(1, max_iter + 1):
            if ids.size == 0:
                break
            g = al * (gt - cw) + be * theta
            stop = np.zeros(ids.size, dtype=bool)
            keep_old = np.zeros(ids.size, dtype=bool)
            if grad_tol is not None:
                keep_old = np.abs(g).max(1) <= grad_tol
                stop |= keep_old
            if rule == "plain":
                step = e * g
                thr = thr_base
            elif rule == "momentum":
                s1 = e * g + cfg["mu"] * s1
                step = s1
                thr = thr_base
            elif rule == "adagrad":
                s1 = s1 + g * g
                den = np.sqrt(s1) + cfg["eps"]
                step = e * g / den
                thr = thr_base / den
            elif rule == "rmsprop":
                s1 = cfg["rho"] * s1 + (1 - cfg["rho"]) * g * g
                den = np.sqrt(s1) + cfg["eps"]
                step = e * g / den
                thr = thr_base / den
            else:
                s1 = cfg["b1"] * s1 + (1 - cfg["b1"]) * g
                s2 = cfg["b2"] * s2 + (1 - cfg["b2"]) * g * g
                den = np.sqrt(s2 / (1 - cfg["b2"] ** t)) + cfg["eps"]
                step = e * (s1 / (1 - cfg["b1"] ** t)) / den
                thr = thr_base / den
            new = theta - step
            if is_lasso:
                new = np.sign(new) * np.maximum(np.abs(new) - thr, 0.0)
            change = new - theta
            if "close" in stops:
                stop |= np.all(np.abs(change) <= 1e-8 + 1e-8 * np.abs(new), axis=1)
            if "abs_step" in stops:
                stop |= np.sqrt((change * change).sum(1)) <= 1e-8
            if "step" in stops:
                stop |= np.sqrt((change * change).sum(1)) <= 1e-8 * (1 + np.sqrt((theta * theta).sum(1)))
            gt_new, q_new = quad(new)
            if "rel" in stops or "cost" in stops:
                # change of the training MSE, formed directly so that no large
                # constant cancels: dJ = -2 c'D + D'G (new + old), D = new - old
                dj = -2 * (cw * change).sum(1) + (change * (gt_new + gt)).sum(1)
            if "rel" in stops:
                stop |= np.abs(dj) / (j_prev + 1e-12) <= 1e-9
                j_prev = j_prev + dj
            if "cost" in stops:
                dc = 0.5 * dj + lam_w * (np.abs(new).sum(1) - np.abs(theta).sum(1))
                stop |= np.abs(dc) < 1e-8
                cost_prev = cost_prev + dc
            res = np.where(keep_old[:, None], theta, new)
            bad = ~np.all(np.isfinite(new), axis=1) & ~keep_old
            done = stop | bad
            if done.any():
                out_theta[ids[done]] = res[done]
                out_iter[ids[done]] = t
                out_status[ids[stop & ~bad]] = "converged"
                out_status[ids[bad]] = "diverged"
                live = ~done
                ids = ids[live]
                Gw, cw, al, be, e, thr_base = Gw[live], cw[live], al[live], be[live], e[live], thr_base[live]
                lam_w, vy, my = lam_w[live], vy[live], my[live]
                s1, s2 = s1[live], s2[live]
                j_prev, cost_prev = j_prev[live], cost_prev[live]
                theta, gt = new[live], gt_new[live]
            else:
                theta, gt = new, gt_new
    if ids.size:
        out_theta[ids] = theta
    return out_theta, out_iter, out_status
